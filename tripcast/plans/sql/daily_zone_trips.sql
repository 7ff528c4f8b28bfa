WITH cur AS (
  SELECT * FROM taxi_trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
)
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pickup_location_id,
       count(*) AS trips, sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip
FROM cur GROUP BY 1, 2
