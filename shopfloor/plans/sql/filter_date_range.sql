WITH e AS (
  SELECT *,
         CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut,
         100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
  FROM production_log
)
SELECT * FROM e WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
