WITH l AS (
    SELECT date, machine, COUNT(*) AS n, SUM(quantite_produite) AS q, SUM(defauts) AS d FROM production_log GROUP BY ALL
), f AS (
    SELECT date, machine, COUNT(*) AS n, SUM(quantite_produite) AS q, SUM(defauts) AS d FROM shift_sheets GROUP BY ALL
), k AS (
    SELECT date, machine FROM l UNION SELECT date, machine FROM f
)
SELECT k.date, k.machine,
       COALESCE(l.n, 0) AS lignes_log, COALESCE(f.n, 0) AS lignes_feuilles,
       CAST(l.q AS BIGINT) AS production_log_totale, CAST(f.q AS BIGINT) AS production_feuilles_totale,
       CAST(l.d AS BIGINT) AS defauts_log_totaux, CAST(f.d AS BIGINT) AS defauts_feuilles_totaux,
       CAST(l.q - f.q AS BIGINT) AS ecart_production
FROM k
LEFT JOIN l ON k.date IS NOT DISTINCT FROM l.date AND k.machine IS NOT DISTINCT FROM l.machine
LEFT JOIN f ON k.date IS NOT DISTINCT FROM f.date AND k.machine IS NOT DISTINCT FROM f.machine
