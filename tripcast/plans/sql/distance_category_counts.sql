WITH cur AS (
  SELECT * FROM taxi_trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
)
SELECT CASE WHEN trip_distance IS NULL THEN NULL WHEN trip_distance <= 2 THEN '0-2 km' WHEN trip_distance <= 5 THEN '2-5 km' ELSE '>5 km' END AS distance_category, count(*) AS trips FROM cur GROUP BY 1
