WITH p AS (
  SELECT lpep_pickup_datetime, PULocationID, DOLocationID, total_amount,
         coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
         + coalesce(tolls_amount, 0) + coalesce(ehail_fee, 0) + coalesce(improvement_surcharge, 0)
         + coalesce(congestion_surcharge, 0) + coalesce(cbd_congestion_fee, 0) AS parts
  FROM trips)
SELECT *, total_amount - parts AS difference FROM p
WHERE total_amount IS NULL OR abs(total_amount - parts) > 0.005
