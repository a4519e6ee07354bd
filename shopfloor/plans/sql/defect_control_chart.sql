WITH days AS (
    SELECT machine, date, AVG(CAST(defauts AS DOUBLE) / NULLIF(quantite_produite, 0) * 100) AS r
    FROM production_log
    WHERE machine IS NOT NULL AND date IS NOT NULL
    GROUP BY machine, date
    HAVING r IS NOT NULL
), limits AS (
    SELECT d.machine, d.date, d.r, AVG(b.r) AS m, 3 * STDDEV_SAMP(b.r) AS s
    FROM days d LEFT JOIN days b ON b.machine = d.machine AND b.date < d.date AND b.date >= d.date - 30
    GROUP BY d.machine, d.date, d.r
)
SELECT machine, date, r AS "Taux_jour", m AS "Taux_reference", m - s AS "Limite_basse", m + s AS "Limite_haute",
       COALESCE(r < m - s - 1e-9 OR r > m + s + 1e-9, FALSE) AS hors_controle
FROM limits
