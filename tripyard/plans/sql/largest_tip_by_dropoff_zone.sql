SELECT d.Zone AS zone_do, g.zone_pu, g.tip_amount
FROM (SELECT p.Zone AS zone_pu, t.DOLocationID, max(t.tip_amount) AS tip_amount
      FROM trips t JOIN zones p ON t.PULocationID = p.LocationID AND p.Zone = 'Harlow Basin North'
      WHERE t.lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND t.lpep_pickup_datetime < TIMESTAMP '2025-12-01'
      GROUP BY 1, 2) g
JOIN zones d ON d.LocationID = g.DOLocationID
ORDER BY g.tip_amount DESC NULLS FIRST
