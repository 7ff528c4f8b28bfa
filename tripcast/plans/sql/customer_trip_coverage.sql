WITH cur AS (
  SELECT * FROM taxi_trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
), has AS (SELECT DISTINCT trip_id FROM customer_data WHERE trip_id IS NOT NULL)
SELECT c.source_month, count(*) AS trips, count(h.trip_id) AS with_customer,
       CAST(count(h.trip_id) AS DOUBLE) / count(*) AS share
FROM cur c LEFT JOIN has h ON h.trip_id = c.trip_id
GROUP BY 1
