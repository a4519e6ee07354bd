WITH e AS (
  SELECT *,
         CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut,
         100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
  FROM production_log
)
SELECT CAST(sum(quantite_produite) AS BIGINT) AS production_totale,
       CAST(sum(defauts) AS BIGINT) AS defauts_totaux,
       avg(Efficacite) AS efficacite_globale,
       count(DISTINCT machine) + max(CASE WHEN machine IS NULL THEN 1 ELSE 0 END) AS nombre_machines,
       count(DISTINCT operateur) + max(CASE WHEN operateur IS NULL THEN 1 ELSE 0 END) AS nombre_operateurs,
       count(*) AS cycles_totaux
FROM e
