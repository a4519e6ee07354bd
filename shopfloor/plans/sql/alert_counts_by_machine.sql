WITH e AS (
  SELECT *,
         CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut,
         100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
  FROM production_log
)
SELECT machine, count(*) AS cycles,
       count(*) FILTER (WHERE (Taux_defaut > 5 OR temps_arret_min > 60 OR Efficacite < 80)) AS alert_cycles,
       CAST(count(*) FILTER (WHERE (Taux_defaut > 5 OR temps_arret_min > 60 OR Efficacite < 80)) AS DOUBLE) / count(*) AS alert_share
FROM e
GROUP BY machine
