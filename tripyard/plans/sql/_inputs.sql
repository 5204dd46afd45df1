-- Loaded snapshot and lookup, as the loaders type them, over the raw tables
-- green_trips and taxi_zones.
trips AS (
  SELECT CAST(VendorID AS BIGINT) AS VendorID,
         CAST(lpep_pickup_datetime AS TIMESTAMP) AS lpep_pickup_datetime,
         CAST(lpep_dropoff_datetime AS TIMESTAMP) AS lpep_dropoff_datetime,
         store_and_fwd_flag,
         CAST(RatecodeID AS BIGINT) AS RatecodeID,
         CAST(PULocationID AS BIGINT) AS PULocationID,
         CAST(DOLocationID AS BIGINT) AS DOLocationID,
         CAST(passenger_count AS BIGINT) AS passenger_count,
         trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
         improvement_surcharge, total_amount,
         CAST(CAST(payment_type AS BIGINT) AS VARCHAR) AS payment_type,
         CAST(CAST(trip_type AS BIGINT) AS VARCHAR) AS trip_type,
         congestion_surcharge, cbd_congestion_fee
  FROM green_trips),
zones AS (
  SELECT CAST(LocationID AS BIGINT) AS LocationID,
         CASE WHEN Borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Borough END AS Borough,
         CASE WHEN Zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Zone END AS Zone,
         CASE WHEN service_zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE service_zone END AS service_zone
  FROM taxi_zones),
zone_attrs AS (
  SELECT LocationID, min(Zone) AS zone, min(Borough) AS borough, min(service_zone) AS service_zone
  FROM zones GROUP BY LocationID)
