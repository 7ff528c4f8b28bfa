WITH cur AS (
  SELECT * FROM taxi_trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
), r AS (
  SELECT CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Disputed' ELSE 'Unknown' END AS payment_label, CASE WHEN trip_distance IS NULL THEN NULL WHEN trip_distance <= 2 THEN '0-2 km' WHEN trip_distance <= 5 THEN '2-5 km' ELSE '>5 km' END AS distance_category,
         CASE WHEN fare_amount = 0 THEN NULL ELSE tip_amount / fare_amount END AS ratio
  FROM cur
)
SELECT payment_label, distance_category, count(*) AS trips, count(ratio) AS rated_trips,
       avg(ratio) AS avg_tip_ratio
FROM r GROUP BY 1, 2
