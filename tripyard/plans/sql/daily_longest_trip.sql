WITH d AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, lpep_pickup_datetime, trip_distance
           FROM trips WHERE lpep_pickup_datetime IS NOT NULL AND trip_distance <= 100),
     m AS (SELECT pickup_date, max(trip_distance) AS max_distance FROM d GROUP BY pickup_date)
SELECT d.pickup_date, m.max_distance, d.lpep_pickup_datetime
FROM d JOIN m ON d.pickup_date = m.pickup_date AND d.trip_distance = m.max_distance
