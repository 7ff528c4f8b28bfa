WITH cur AS (
  SELECT * FROM taxi_trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
)
SELECT strftime(c.tpep_pickup_datetime, '%Y-%m') AS pickup_month, z.borough,
       count(*) AS trips, sum(c.total_amount) AS revenue
FROM cur c LEFT JOIN taxi_zones z ON z.zone_id = c.pickup_location_id
GROUP BY 1, 2
