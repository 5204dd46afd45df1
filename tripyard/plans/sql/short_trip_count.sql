SELECT count(*) AS total_trips FROM trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01'
  AND trip_distance <= 1
