SELECT CASE grouping(z.borough, t.PULocationID) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END AS level,
       z.borough, t.PULocationID, count(*) AS trips, sum(t.total_amount) AS total_amount
FROM trips t LEFT JOIN zone_attrs z ON z.LocationID = t.PULocationID
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND t.lpep_pickup_datetime < TIMESTAMP '2025-12-01'
GROUP BY ROLLUP (z.borough, t.PULocationID)
