WITH e AS (
  SELECT *,
         CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut,
         100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
  FROM production_log
)
SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST, machine ASC NULLS FIRST, shift ASC NULLS FIRST, operateur ASC NULLS FIRST, quantite_produite ASC NULLS FIRST, defauts ASC NULLS FIRST, temps_arret_min ASC NULLS FIRST, maintenance_preventive ASC NULLS FIRST, temperature ASC NULLS FIRST, humidite ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM (
  SELECT * FROM e
  WHERE machine = 'A001' AND shift = 'Nuit' AND date BETWEEN DATE '2025-05-01' AND DATE '2025-06-15'
  ORDER BY date ASC NULLS FIRST, machine ASC NULLS FIRST, shift ASC NULLS FIRST, operateur ASC NULLS FIRST, quantite_produite ASC NULLS FIRST, defauts ASC NULLS FIRST, temps_arret_min ASC NULLS FIRST, maintenance_preventive ASC NULLS FIRST, temperature ASC NULLS FIRST, humidite ASC NULLS FIRST
  LIMIT 100
) t
