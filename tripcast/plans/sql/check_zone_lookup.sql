SELECT 'zone_id_not_null' AS rule, count(*) FILTER (WHERE zone_id IS NULL) AS violations FROM taxi_zones
UNION ALL
SELECT 'zone_id_unique', count(*) FROM (SELECT zone_id FROM taxi_zones WHERE zone_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'zone_name_max_255', count(*) FILTER (WHERE length(zone_name) > 255) FROM taxi_zones
UNION ALL
SELECT 'zone_name_null', count(*) FILTER (WHERE zone_name IS NULL) FROM taxi_zones
UNION ALL
SELECT 'zone_name_untrimmed', count(*) FILTER (WHERE regexp_matches(zone_name, '^\s|\s$')) FROM taxi_zones
