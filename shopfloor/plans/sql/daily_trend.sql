WITH e AS (
  SELECT *,
         CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut,
         100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
  FROM production_log
)
SELECT date,
       CAST(sum(quantite_produite) AS BIGINT) AS Production_journaliere,
       avg(defauts) AS Defauts_moyens,
       avg(Efficacite) AS Efficacite_journaliere
FROM e
GROUP BY date
ORDER BY date ASC NULLS FIRST
