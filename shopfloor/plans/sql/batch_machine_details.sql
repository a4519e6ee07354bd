WITH e AS (
  SELECT *,
         CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut,
         100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
  FROM production_log
)
SELECT r.request_id, r.machine_id AS machine,
       CAST(sum(e.quantite_produite) AS BIGINT) AS production_totale,
       avg(e.defauts) AS defauts_moyens,
       avg(e.temps_arret_min) AS temps_arret_moyen,
       max(e.quantite_produite) AS production_max,
       min(e.quantite_produite) AS production_min,
       avg(e.temperature) AS temperature_moyenne,
       avg(e.humidite) AS humidite_moyenne
FROM api_requests r JOIN e ON e.machine = r.machine_id
WHERE r.endpoint = '/machines/{id}/details'
GROUP BY r.request_id, r.machine_id
