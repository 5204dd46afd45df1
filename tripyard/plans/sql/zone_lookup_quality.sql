WITH per_id AS (
  SELECT LocationID, count(*) AS rows, min(Zone) AS zone,
         count(*) FILTER (WHERE Zone IS NULL) AS missing,
         count(*) FILTER (WHERE Zone <> trim(Zone, ' ' || chr(9) || chr(10) || chr(13))) AS padded
  FROM zones GROUP BY LocationID),
shared AS (
  SELECT DISTINCT z.LocationID FROM zones z
  WHERE z.Zone IN (SELECT Zone FROM zones WHERE Zone IS NOT NULL GROUP BY Zone HAVING count(DISTINCT LocationID) > 1)),
kinds AS (
  SELECT 'repeated_id' AS kind, LocationID FROM per_id WHERE rows > 1
  UNION ALL SELECT 'missing_name', LocationID FROM per_id WHERE missing > 0
  UNION ALL SELECT 'padded_name', LocationID FROM per_id WHERE padded > 0
  UNION ALL SELECT 'shared_name', LocationID FROM shared)
SELECT k.kind, k.LocationID, p.zone, p.rows FROM kinds k JOIN per_id p USING (LocationID)
