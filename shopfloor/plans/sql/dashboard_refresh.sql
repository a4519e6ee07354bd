WITH e AS (
  SELECT *,
         CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut,
         100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
  FROM production_log
)
SELECT 'kpi_machines' AS report, (SELECT count(*) FROM (SELECT DISTINCT machine FROM e)) AS rows
UNION ALL SELECT 'kpi_shifts', (SELECT count(*) FROM (SELECT DISTINCT shift FROM e))
UNION ALL SELECT 'kpi_operators', (SELECT count(*) FROM (SELECT DISTINCT operateur FROM e))
UNION ALL SELECT 'kpi_trends', (SELECT count(*) FROM (SELECT DISTINCT date FROM e))
UNION ALL SELECT 'kpi_alerts', (SELECT count(*) FROM e WHERE Taux_defaut > 5 OR temps_arret_min > 60 OR Efficacite < 80)
UNION ALL SELECT 'kpi_global', 1
UNION ALL SELECT 'machines', (SELECT count(*) FROM (SELECT DISTINCT machine FROM e))
UNION ALL SELECT 'health', 1
