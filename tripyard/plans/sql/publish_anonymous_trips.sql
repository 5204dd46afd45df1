WITH rides AS (
  SELECT DISTINCT * FROM trips
  WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01'),
located AS (
  SELECT r.trip_distance, r.fare_amount, date_trunc('hour', lpep_pickup_datetime) AS h,
         CAST(date_trunc('day', lpep_pickup_datetime) AS TIMESTAMP) AS d,
         CAST(date_trunc('month', lpep_pickup_datetime) AS TIMESTAMP) AS m,
         CAST(PULocationID AS VARCHAR) AS pz, CAST(DOLocationID AS VARCHAR) AS dz, p.borough AS pb, o.borough AS ob
  FROM rides r LEFT JOIN zone_attrs p ON p.LocationID = r.PULocationID LEFT JOIN zone_attrs o ON o.LocationID = r.DOLocationID),
level_1 AS (SELECT *, count(*) OVER (PARTITION BY h, pz, dz) AS n1 FROM located),
level_2 AS (SELECT *, count(*) OVER (PARTITION BY d, pz, dz) AS n2 FROM level_1 WHERE n1 < 10),
level_3 AS (SELECT *, count(*) OVER (PARTITION BY d, pb, ob) AS n3 FROM level_2 WHERE n2 < 10),
level_4 AS (SELECT *, count(*) OVER (PARTITION BY m, pb, ob) AS n4 FROM level_3 WHERE n3 < 10),
published AS (
  SELECT 1 AS level, h AS period_start, pz AS pickup_area, dz AS dropoff_area, trip_distance, fare_amount FROM level_1 WHERE n1 >= 10
  UNION ALL SELECT 2, d, pz, dz, trip_distance, fare_amount FROM level_2 WHERE n2 >= 10
  UNION ALL SELECT 3, d, pb, ob, trip_distance, fare_amount FROM level_3 WHERE n3 >= 10
  UNION ALL SELECT 4, m, pb, ob, trip_distance, fare_amount FROM level_4 WHERE n4 >= 10)
SELECT level, period_start, pickup_area, dropoff_area, count(*) AS trips,
       CASE WHEN count(trip_distance) >= 10 THEN avg(trip_distance) END AS avg_distance,
       CASE WHEN count(fare_amount) >= 10 THEN avg(fare_amount) END AS avg_fare
FROM published GROUP BY ALL
