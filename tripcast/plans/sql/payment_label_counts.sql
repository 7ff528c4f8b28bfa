WITH cur AS (
  SELECT * FROM taxi_trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
)
SELECT CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Disputed' ELSE 'Unknown' END AS payment_label, count(*) AS trips FROM cur GROUP BY 1
