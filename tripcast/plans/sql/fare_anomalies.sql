WITH cur AS (
  SELECT * FROM taxi_trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
), flagged AS (
  SELECT trip_id, source_month,
         list_filter([
           CASE WHEN fare_amount <= 0 THEN 'non_positive_fare' END,
           CASE WHEN total_amount < 0 THEN 'negative_total' END,
           CASE WHEN CAST(epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime)) AS BIGINT) <= 0 THEN 'non_positive_duration' END,
           CASE WHEN trip_distance < 0 OR trip_distance > 1000 OR isnan(trip_distance) THEN 'bad_distance' END
         ], lambda x: x IS NOT NULL) AS anomalies
  FROM cur
)
SELECT * FROM flagged WHERE len(anomalies) > 0
