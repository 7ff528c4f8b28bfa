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
), w AS (
  SELECT city_id, poll_id, TIMESTAMP '1970-01-01' + to_seconds(
           CAST(json_extract_string(j, '$.dt') AS DOUBLE) + CAST(json_extract_string(j, '$.timezone') AS DOUBLE)) AS observed_at,
         json_extract_string(j, '$.weather[0].description') AS description_temps,
         round_even(TRY_CAST(json_extract_string(j, '$.main.temp') AS DOUBLE) * 100, 0) / 100 + 0.0 AS temperature,
         TRY_CAST(json_extract_string(j, '$.wind.speed') AS DOUBLE) AS vitesse_vent_m_per_sec,
         coalesce(TRY_CAST(json_extract_string(j, '$.rain."1h"') AS DOUBLE), 0.0) AS precipitations_1h_mm_per_h
  FROM c WHERE reason IS NULL AND json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(j, '$.timezone') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  QUALIFY row_number() OVER (PARTITION BY city_id, observed_at ORDER BY poll_id DESC) = 1
), t AS (
  SELECT * FROM taxi_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
), d AS (
  SELECT trip_id, tpep_pickup_datetime, pickup_location_id, city_id
  FROM t LEFT JOIN zone_cities ON zone_id = pickup_location_id
)
SELECT d.*, w.poll_id, w.observed_at, w.description_temps, w.temperature, w.vitesse_vent_m_per_sec, w.precipitations_1h_mm_per_h
FROM d ASOF LEFT JOIN w ON w.city_id = d.city_id AND d.tpep_pickup_datetime >= w.observed_at
