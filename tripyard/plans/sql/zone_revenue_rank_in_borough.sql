WITH s AS (SELECT PULocationID, sum(total_amount) AS total_amount FROM trips
           WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01'
           GROUP BY PULocationID)
SELECT z.borough, s.PULocationID, z.zone, s.total_amount,
       CAST(rank() OVER (PARTITION BY z.borough ORDER BY s.total_amount DESC NULLS LAST) AS INTEGER) AS rank
FROM s JOIN zone_attrs z ON z.LocationID = s.PULocationID
