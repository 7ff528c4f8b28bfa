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
)
SELECT city_id, obs_date, poll_id, json_extract_string(j, '$.weather[0].description') AS description_temps,
         round_even(TRY_CAST(json_extract_string(j, '$.main.temp') AS DOUBLE) * 100, 0) / 100 + 0.0 AS temperature,
         round_even(TRY_CAST(json_extract_string(j, '$.main.feels_like') AS DOUBLE) * 100, 0) / 100 + 0.0 AS temperature_ressentie_c,
         TRY_CAST(json_extract_string(j, '$.main.humidity') AS DOUBLE) AS humidite_wm,
         TRY_CAST(json_extract_string(j, '$.main.pressure') AS DOUBLE) AS pression_atmospherique_hpa,
         TRY_CAST(json_extract_string(j, '$.main.sea_level') AS DOUBLE) AS niveau_mer_hpa,
         TRY_CAST(json_extract_string(j, '$.main.grnd_level') AS DOUBLE) AS pression_sol_hpa,
         TRY_CAST(json_extract_string(j, '$.wind.speed') AS DOUBLE) AS vitesse_vent_m_per_sec,
         TRY_CAST(json_extract_string(j, '$.wind.deg') AS DOUBLE) AS direction_vent_deg,
         coalesce(TRY_CAST(json_extract_string(j, '$.wind.gust') AS DOUBLE), 0.0) AS rafales_vent_m_per_sec,
         coalesce(TRY_CAST(json_extract_string(j, '$.rain."1h"') AS DOUBLE), 0.0) AS precipitations_1h_mm_per_h,
         TRY_CAST(json_extract_string(j, '$.clouds.all') AS DOUBLE) AS couverture_nuageuse_perc,
         printf('%02d:%02d:%02d', ((sr % 86400 + 86400) % 86400) // 3600,
                (((sr % 86400 + 86400) % 86400) % 3600) // 60, ((sr % 86400 + 86400) % 86400) % 60) AS heure_lever_soleil,
         printf('%02d:%02d:%02d', ((ss % 86400 + 86400) % 86400) // 3600,
                (((ss % 86400 + 86400) % 86400) % 3600) // 60, ((ss % 86400 + 86400) % 86400) % 60) AS heure_coucher_soleil
FROM d
QUALIFY row_number() OVER (PARTITION BY city_id, obs_date ORDER BY poll_id) = 1
