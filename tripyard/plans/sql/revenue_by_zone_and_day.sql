SELECT CAST(t.lpep_pickup_datetime AS DATE) AS pickup_date, t.PULocationID, z.zone,
       count(*) AS trips, sum(t.total_amount) AS total_amount, sum(t.tip_amount) AS tip_amount
FROM trips t LEFT JOIN zone_attrs z ON z.LocationID = t.PULocationID
WHERE t.lpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
