WITH cur AS (
  SELECT * FROM taxi_trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
)
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
       avg(CASE WHEN NOT isnan(trip_distance) THEN trip_distance END) AS avg_distance,
       avg(total_amount) AS avg_total
FROM cur GROUP BY 1, 2
