SELECT t.PULocationID, t.DOLocationID, p.zone AS zone_pu, d.zone AS zone_do, count(*) AS trips,
       avg(t.trip_distance) AS avg_distance, avg(t.total_amount) AS avg_total
FROM trips t
LEFT JOIN zone_attrs p ON p.LocationID = t.PULocationID
LEFT JOIN zone_attrs d ON d.LocationID = t.DOLocationID
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND t.lpep_pickup_datetime < TIMESTAMP '2025-12-01'
GROUP BY 1, 2, 3, 4
