WITH roles AS (
  SELECT 'pickup' AS role, pickup_location_id AS location_id FROM taxi_trips
  UNION ALL
  SELECT 'dropoff' AS role, dropoff_location_id AS location_id FROM taxi_trips
)
SELECT role, location_id, count(*) AS trip_rows
FROM roles r
WHERE location_id IS NULL OR NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.zone_id = r.location_id)
GROUP BY role, location_id
