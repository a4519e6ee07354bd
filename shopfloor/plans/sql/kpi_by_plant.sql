SELECT plant,
       CAST(SUM(quantite_produite) AS BIGINT) AS "Total_production",
       AVG(defauts) AS "Defauts_moyens",
       AVG(100 - temps_arret_min / 8.0) AS "Efficacite_moyenne"
FROM plant_log
GROUP BY plant
