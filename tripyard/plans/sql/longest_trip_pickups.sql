SELECT lpep_pickup_datetime FROM trips
WHERE trip_distance = (SELECT max(trip_distance) FROM trips WHERE trip_distance <= 100)
