SELECT min(id) AS min_id, list_sort(list(id)) AS ids, count(*) AS copies
FROM dim_weather
GROUP BY description_temps, temperature, temperature_ressentie_c, humidite_wm,
         pression_atmospherique_hpa, niveau_mer_hpa, pression_sol_hpa, vitesse_vent_m_per_sec,
         direction_vent_deg, rafales_vent_m_per_sec, precipitations_1h_mm_per_h,
         couverture_nuageuse_perc, heure_lever_soleil, heure_coucher_soleil
HAVING count(*) >= 2
