WITH e AS (
  SELECT *,
         CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut,
         100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
  FROM production_log
)
SELECT p.profile_id, p.profile_name,
       CAST((SELECT count(*) FROM e
             WHERE e.Taux_defaut > p.max_defect_rate OR e.temps_arret_min > p.max_downtime
                OR e.Efficacite < p.min_efficiency) AS BIGINT) AS alert_cycles,
       CAST((SELECT count(*) FROM e) AS BIGINT) AS cycles
FROM alert_thresholds p
