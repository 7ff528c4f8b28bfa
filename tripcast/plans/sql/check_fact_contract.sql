WITH cand AS (
  SELECT t.trip_id,
         CASE WHEN t.trip_distance IS NULL THEN NULL WHEN t.trip_distance <= 2 THEN '0-2 km'
              WHEN t.trip_distance <= 5 THEN '2-5 km' ELSE '>5 km' END AS distance_category,
         CASE t.payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
              WHEN 4 THEN 'Disputed' ELSE 'Unknown' END AS payment_type,
         z.zone_name
  FROM taxi_trips t LEFT JOIN taxi_zones z ON z.zone_id = t.pickup_location_id
)
SELECT 'trip_id_not_null' AS rule, count(*) FILTER (WHERE trip_id IS NULL) AS violations FROM cand
UNION ALL
SELECT 'trip_id_unique', count(*) FROM (SELECT trip_id FROM cand WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'distance_category_max_50', count(*) FILTER (WHERE length(distance_category) > 50) FROM cand
UNION ALL
SELECT 'payment_type_max_50', count(*) FILTER (WHERE length(payment_type) > 50) FROM cand
UNION ALL
SELECT 'zone_name_max_255', count(*) FILTER (WHERE length(zone_name) > 255) FROM cand
