SELECT file_name, landed_at AT TIME ZONE 'UTC' AS landed_at, line,
       (SELECT coalesce(max(id), 0) FROM dim_weather)
       + row_number() OVER (ORDER BY landed_at NULLS FIRST, file_name NULLS FIRST, line NULLS FIRST) AS id
FROM weather_lines
