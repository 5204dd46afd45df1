WITH c AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, count(*) AS trips
           FROM trips
           WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01'
           GROUP BY 1, 2)
SELECT c.pickup_date, c.PULocationID, z.zone, c.trips
FROM c LEFT JOIN zone_attrs z ON z.LocationID = c.PULocationID
WHERE c.trips = (SELECT max(trips) FROM c c2 WHERE c2.pickup_date = c.pickup_date)
