SELECT PULocationID, count(*) AS trips, count(*) FILTER (WHERE trip_distance <= 1) AS short_trips,
       count(*) FILTER (WHERE trip_distance <= 1) / count(*) AS share
FROM trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01'
GROUP BY PULocationID
