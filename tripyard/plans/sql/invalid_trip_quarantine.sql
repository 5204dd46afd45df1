WITH r AS (
  SELECT *, list_filter([
      CASE WHEN lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL THEN 'missing_time' END,
      CASE WHEN lpep_dropoff_datetime < lpep_pickup_datetime THEN 'dropoff_before_pickup' END,
      CASE WHEN lpep_pickup_datetime IS NULL OR NOT (lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01') THEN 'outside_range' END,
      CASE WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'bad_distance' END,
      CASE WHEN total_amount < 0 THEN 'negative_total' END], lambda x: x IS NOT NULL) AS reasons
  FROM trips)
SELECT * FROM r WHERE len(reasons) > 0
