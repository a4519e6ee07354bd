SELECT *, CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut
FROM production_log
