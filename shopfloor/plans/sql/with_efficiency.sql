SELECT *, 100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
FROM production_log
