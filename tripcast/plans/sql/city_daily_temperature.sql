WITH p AS (
  SELECT *, CASE WHEN regexp_matches(body, '^\s*\{') AND json_valid(body) THEN body END AS j
  FROM weather_payloads
), c AS (
  SELECT *,
         CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_status'
              WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty_body'
              WHEN j IS NULL THEN 'malformed_json'
              WHEN json_extract_string(j, '$.weather[0].description') IS NULL
                OR TRY_CAST(json_extract_string(j, '$.main.temp') AS DOUBLE) IS NULL
                OR TRY_CAST(json_extract_string(j, '$.main.feels_like') AS DOUBLE) IS NULL
                OR TRY_CAST(json_extract_string(j, '$.main.humidity') AS DOUBLE) IS NULL
                OR TRY_CAST(json_extract_string(j, '$.main.pressure') AS DOUBLE) IS NULL
                OR TRY_CAST(json_extract_string(j, '$.wind.speed') AS DOUBLE) IS NULL
                OR TRY_CAST(json_extract_string(j, '$.wind.deg') AS DOUBLE) IS NULL
                OR TRY_CAST(json_extract_string(j, '$.clouds.all') AS DOUBLE) IS NULL
                OR TRY_CAST(json_extract_string(j, '$.sys.sunrise') AS BIGINT) IS NULL
                OR TRY_CAST(json_extract_string(j, '$.sys.sunset') AS BIGINT) IS NULL
              THEN 'missing_field' END AS reason
  FROM p
), v AS (
  SELECT *, TRY_CAST(json_extract_string(j, '$.sys.sunrise') AS BIGINT) AS sr,
         TRY_CAST(json_extract_string(j, '$.sys.sunset') AS BIGINT) AS ss
  FROM c WHERE reason IS NULL
), d AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(CAST(json_extract_string(j, '$.dt') AS DOUBLE) / 86400) AS INTEGER) AS obs_date
  FROM v WHERE json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), polls AS (
  SELECT DISTINCT poll_id, city_id, obs_date,
         round_even(TRY_CAST(json_extract_string(j, '$.main.temp') AS DOUBLE) * 100, 0) / 100 + 0.0 AS temperature
  FROM d
)
SELECT city_id, obs_date, count(*) AS polls, min(temperature) AS min_temp,
       max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM polls GROUP BY 1, 2
