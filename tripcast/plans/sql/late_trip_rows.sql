SELECT trip_id, source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       CAST(CAST(substr(source_month, 1, 4) AS INTEGER) * 12 + CAST(substr(source_month, 6, 2) AS INTEGER)
            - (year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime)) AS INTEGER) AS months_late
FROM taxi_trips
WHERE tpep_pickup_datetime IS NOT NULL
  AND strftime(tpep_pickup_datetime, '%Y-%m') <> source_month
