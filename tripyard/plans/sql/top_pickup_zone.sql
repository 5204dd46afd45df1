SELECT z.Zone, a.total_amount
FROM (SELECT PULocationID, sum(total_amount) AS total_amount FROM trips
      WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-18' AND lpep_pickup_datetime < TIMESTAMP '2025-11-19'
      GROUP BY PULocationID) a
JOIN zones z ON z.LocationID = a.PULocationID
ORDER BY a.total_amount DESC NULLS FIRST
LIMIT 1
