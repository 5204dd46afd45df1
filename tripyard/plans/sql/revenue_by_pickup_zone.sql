SELECT a.PULocationID, z.Zone, a.trips, a.total_amount
FROM (SELECT PULocationID, count(*) AS trips, sum(total_amount) AS total_amount FROM trips
      WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01'
      GROUP BY PULocationID) a
JOIN zones z ON z.LocationID = a.PULocationID
ORDER BY a.total_amount DESC NULLS FIRST
