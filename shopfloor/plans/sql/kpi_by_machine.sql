WITH e AS (
  SELECT *,
         CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut,
         100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
  FROM production_log
)
SELECT machine,
       CAST(sum(quantite_produite) AS BIGINT) AS Total_production,
       avg(defauts) AS Defauts_moyens,
       avg(temps_arret_min) AS Temps_arret_moyen,
       avg(Taux_defaut) AS Taux_defaut_moyen,
       avg(Efficacite) AS Efficacite_moyenne
FROM e
GROUP BY machine
