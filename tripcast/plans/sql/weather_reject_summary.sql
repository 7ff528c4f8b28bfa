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
), g AS (
  SELECT city_id, reason, count(*) AS n FROM c GROUP BY 1, 2
)
SELECT city_id, reason, n AS rejected, CAST(sum(n) OVER (PARTITION BY city_id) AS BIGINT) AS polls,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY city_id) AS share
FROM g
QUALIFY reason IS NOT NULL
