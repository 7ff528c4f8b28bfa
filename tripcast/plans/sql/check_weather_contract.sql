SELECT 'id_not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM dim_weather
UNION ALL
SELECT 'id_unique', count(*) FROM (SELECT id FROM dim_weather WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'description_temps_max_100', count(*) FILTER (WHERE length(description_temps) > 100) FROM dim_weather
UNION ALL
SELECT 'heure_lever_soleil_time', count(*) FILTER (WHERE heure_lever_soleil IS NOT NULL
  AND NOT regexp_full_match(heure_lever_soleil, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')) FROM dim_weather
UNION ALL
SELECT 'heure_coucher_soleil_time', count(*) FILTER (WHERE heure_coucher_soleil IS NOT NULL
  AND NOT regexp_full_match(heure_coucher_soleil, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')) FROM dim_weather
