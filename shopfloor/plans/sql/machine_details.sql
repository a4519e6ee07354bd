WITH e AS (
  SELECT *,
         CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut,
         100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
  FROM production_log
)
SELECT machine,
       CAST(sum(quantite_produite) AS BIGINT) AS production_totale,
       avg(defauts) AS defauts_moyens,
       avg(temps_arret_min) AS temps_arret_moyen,
       max(quantite_produite) AS production_max,
       min(quantite_produite) AS production_min,
       avg(temperature) AS temperature_moyenne,
       avg(humidite) AS humidite_moyenne
FROM e
WHERE machine = 'A001'
GROUP BY machine
