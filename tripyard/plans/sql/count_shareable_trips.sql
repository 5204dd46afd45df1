WITH rides AS (
  SELECT DISTINCT * FROM trips
  WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01'),
moments AS (
  SELECT PULocationID, DOLocationID, lpep_pickup_datetime AS moment, count(*) AS trips FROM rides GROUP BY ALL),
starts AS (
  SELECT *, CASE WHEN moment <= lag(moment) OVER route + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS starts_run
  FROM moments WINDOW route AS (PARTITION BY PULocationID, DOLocationID ORDER BY moment)),
runs AS (
  SELECT *, sum(starts_run) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY moment) AS run FROM starts),
lengths AS (
  SELECT PULocationID, DOLocationID, run, sum(trips) AS trips FROM runs GROUP BY ALL)
SELECT PULocationID, DOLocationID, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(trips // 2) AS BIGINT) AS rides_saved
FROM lengths GROUP BY ALL
