SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files,
       min(landed_at) AT TIME ZONE 'UTC' AS first_landed_at,
       max(landed_at) AT TIME ZONE 'UTC' AS last_landed_at
FROM weather_lines
WHERE NOT regexp_full_match(line, '\s*')
GROUP BY line
HAVING count(DISTINCT file_name) >= 2
