WITH l AS (
  SELECT *, CASE WHEN regexp_matches(line, '^\s*\{') AND json_valid(line) THEN line END AS j
  FROM weather_lines
), k AS (
  SELECT *, j IS NOT NULL
    AND coalesce(json_type(j, '$.description_temps') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(j, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(j, '$.temperature_ressentie_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(j, '$.humidite_wm') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(j, '$.pression_atmospherique_hpa') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(j, '$.niveau_mer_hpa') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(j, '$.pression_sol_hpa') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(j, '$.vitesse_vent_m_per_sec') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(j, '$.direction_vent_deg') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(j, '$.rafales_vent_m_per_sec') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(j, '$.precipitations_1h_mm_per_h') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(j, '$.couverture_nuageuse_perc') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(j, '$.heure_lever_soleil') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(j, '$.heure_coucher_soleil') IN ('VARCHAR', 'NULL'), true) AS ok
  FROM l
)
SELECT file_name, landed_at AT TIME ZONE 'UTC' AS landed_at, line FROM k
WHERE NOT (line IS NULL OR regexp_full_match(line, '\s*')) AND NOT ok
