WITH s AS (SELECT file_name, CASE WHEN json_valid(body) THEN body END AS j FROM weather_snapshots)
SELECT file_name,
       json_extract_string(j, '$."Description_Temps"') AS description_temps,
       TRY_CAST(json_extract_string(j, '$."Temperature"') AS DOUBLE) AS temperature,
       TRY_CAST(json_extract_string(j, '$."Temperature_Ressentie_C"') AS DOUBLE) AS temperature_ressentie_c,
       TRY_CAST(json_extract_string(j, '$."Humidite_WM"') AS DOUBLE) AS humidite_wm,
       TRY_CAST(json_extract_string(j, '$."Pression_Atmospherique_hPa"') AS DOUBLE) AS pression_atmospherique_hpa,
       TRY_CAST(json_extract_string(j, '$."Niveau_Mer_hPa"') AS DOUBLE) AS niveau_mer_hpa,
       TRY_CAST(json_extract_string(j, '$."Pression_Sol_hPa"') AS DOUBLE) AS pression_sol_hpa,
       TRY_CAST(json_extract_string(j, '$."Vitesse_Vent_m_per_sec"') AS DOUBLE) AS vitesse_vent_m_per_sec,
       TRY_CAST(json_extract_string(j, '$."Direction_Vent_DEG"') AS DOUBLE) AS direction_vent_deg,
       TRY_CAST(json_extract_string(j, '$."Rafales_Vent_m_per_sec"') AS DOUBLE) AS rafales_vent_m_per_sec,
       TRY_CAST(json_extract_string(j, '$."Precipitations_1h_mm_per_h)"') AS DOUBLE) AS precipitations_1h_mm_per_h,
       TRY_CAST(json_extract_string(j, '$."Couverture_Nuageuse_perc"') AS DOUBLE) AS couverture_nuageuse_perc,
       json_extract_string(j, '$."Heure_Lever_Soleil"') AS heure_lever_soleil,
       json_extract_string(j, '$."Heure_Coucher_Soleil"') AS heure_coucher_soleil
FROM s
