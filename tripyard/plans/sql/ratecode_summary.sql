SELECT RatecodeID, count(*) AS trips, count(*) / (SELECT count(*) FROM trips) AS share,
       avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare
FROM trips GROUP BY RatecodeID
