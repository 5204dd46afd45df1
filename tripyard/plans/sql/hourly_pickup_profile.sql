SELECT CAST(isodow(lpep_pickup_datetime) AS INTEGER) AS day_of_week,
       CAST(hour(lpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, avg(trip_distance) AS avg_distance
FROM trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01'
GROUP BY 1, 2
