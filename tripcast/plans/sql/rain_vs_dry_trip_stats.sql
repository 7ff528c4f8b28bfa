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
), weather AS (
  SELECT *, CASE WHEN regexp_full_match(heure_lever_soleil, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                 THEN CAST(substr(heure_lever_soleil, 1, 2) AS INTEGER) END AS sunrise_hour
  FROM dim_weather
)
SELECT f.pickup_hour, w.precipitations_1h_mm_per_h > 0 AS rainy, count(*) AS pairs,
       count(DISTINCT f.trip_id) AS trips, avg(f.tip_percentage) AS avg_tip_percentage
FROM fact f JOIN weather w ON f.pickup_hour = w.sunrise_hour
GROUP BY f.pickup_hour, w.precipitations_1h_mm_per_h > 0
