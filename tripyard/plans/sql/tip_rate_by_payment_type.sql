SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       sum(tip_amount) AS tip_sum, sum(fare_amount) AS fare_sum,
       CASE WHEN sum(fare_amount) = 0 THEN NULL ELSE sum(tip_amount) / sum(fare_amount) END AS tip_rate
FROM trips GROUP BY payment_type
