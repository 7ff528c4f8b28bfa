WITH cur AS (
  SELECT * FROM taxi_trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
), counts AS (
  SELECT pickup_location_id, count(*) AS trips FROM cur
  WHERE pickup_location_id IS NOT NULL GROUP BY 1
), ranked AS (
  SELECT CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank, pickup_location_id, trips
  FROM counts
)
SELECT r.rank, r.pickup_location_id, z.zone_name, r.trips
FROM ranked r LEFT JOIN taxi_zones z ON z.zone_id = r.pickup_location_id
WHERE r.rank <= 10
