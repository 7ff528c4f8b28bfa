WITH b AS (
  SELECT *, CAST(source_month || '-01' AS DATE) AS m0 FROM taxi_trips
), r AS (
  SELECT trip_id, source_month,
         list_filter([
           CASE WHEN trip_id IS NULL THEN 'null_trip_id' END,
           CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'null_time' END,
           CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'negative_duration' END,
           CASE WHEN tpep_pickup_datetime < CAST(m0 - INTERVAL 1 MONTH AS TIMESTAMP)
                  OR tpep_pickup_datetime >= CAST(m0 + INTERVAL 1 MONTH AS TIMESTAMP)
                THEN 'pickup_out_of_range' END,
           CASE WHEN pickup_location_id IS NULL THEN 'null_location' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM b
)
SELECT trip_id, source_month, len(reasons) = 0 AS valid, reasons FROM r
