WITH f AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*) AS lines
  FROM weather_lines GROUP BY 1
), s AS (
  SELECT *, CASE WHEN regexp_full_match(file_name, 'weather_data_[0-9]{8}_[0-9]{6}\.json')
                 THEN timezone('UTC', strptime(substr(file_name, 14, 15), '%Y%m%d_%H%M%S')) END AS run_stamp
  FROM f
)
SELECT file_name, run_stamp AT TIME ZONE 'UTC' AS run_stamp,
       landed_at AT TIME ZONE 'UTC' AS landed_at, lines,
       (epoch_us(landed_at) - epoch_us(run_stamp)) / 3.6e9 AS delay_hours
FROM s
WHERE (epoch_us(landed_at) - epoch_us(run_stamp)) / 3.6e9 > 24
