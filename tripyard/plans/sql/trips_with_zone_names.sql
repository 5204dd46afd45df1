SELECT t.lpep_pickup_datetime, t.PULocationID, t.DOLocationID, t.trip_distance, t.total_amount,
       p.Zone AS zone_pu, p.Borough AS borough_pu, d.Zone AS zone_do, d.Borough AS borough_do
FROM trips t JOIN zones p ON p.LocationID = t.PULocationID JOIN zones d ON d.LocationID = t.DOLocationID
