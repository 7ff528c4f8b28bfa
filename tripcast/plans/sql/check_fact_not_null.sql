WITH cur AS (
  SELECT * FROM taxi_trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
), fact AS (
  SELECT c.trip_id,
         CAST(epoch(date_trunc('second', c.tpep_dropoff_datetime))
              - epoch(date_trunc('second', c.tpep_pickup_datetime)) AS BIGINT) AS trip_duration,
         CASE WHEN c.trip_distance IS NULL THEN NULL
              WHEN c.trip_distance <= 2 THEN '0-2 km'
              WHEN c.trip_distance <= 5 THEN '2-5 km'
              ELSE '>5 km' END AS distance_category,
         CASE c.payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash'
              WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Disputed' ELSE 'Unknown' END AS payment_type,
         CASE WHEN c.fare_amount = 0 THEN NULL ELSE c.tip_amount / c.fare_amount END AS tip_percentage,
         CAST(hour(c.tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(c.tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek,
         c.pickup_location_id, z.zone_name
  FROM cur c LEFT JOIN taxi_zones z ON z.zone_id = c.pickup_location_id
), counts AS (
  SELECT count(*) FILTER (WHERE trip_id IS NULL) AS trip_id,
         count(*) FILTER (WHERE trip_duration IS NULL) AS trip_duration,
         count(*) FILTER (WHERE distance_category IS NULL) AS distance_category,
         count(*) FILTER (WHERE payment_type IS NULL) AS payment_type,
         count(*) FILTER (WHERE tip_percentage IS NULL) AS tip_percentage,
         count(*) FILTER (WHERE pickup_hour IS NULL) AS pickup_hour,
         count(*) FILTER (WHERE pickup_dayofweek IS NULL) AS pickup_dayofweek,
         count(*) FILTER (WHERE pickup_location_id IS NULL) AS pickup_location_id,
         count(*) FILTER (WHERE zone_name IS NULL) AS zone_name
  FROM fact
)
SELECT column_name, CAST(null_rows AS BIGINT) AS null_rows
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
WHERE null_rows > 0
