SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE cbd_congestion_fee > 0) AS fee_trips,
       count(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS fee_unknown,
       sum(cbd_congestion_fee) AS fee_sum
FROM trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1
