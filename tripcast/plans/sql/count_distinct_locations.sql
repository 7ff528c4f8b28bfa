WITH cur AS (
  SELECT * FROM taxi_trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
)
SELECT count(DISTINCT z.zone_name) AS distinct_zones,
       count(DISTINCT c.pickup_location_id) AS distinct_pickup_locations
FROM cur c LEFT JOIN taxi_zones z ON z.zone_id = c.pickup_location_id
