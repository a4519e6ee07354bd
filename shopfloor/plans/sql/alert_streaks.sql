WITH days AS (
  SELECT machine, date, count(*) AS cycles,
         avg(CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100) AS taux,
         avg(temps_arret_min) AS arret,
         avg(100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0) AS efficacite
  FROM production_log WHERE machine IS NOT NULL AND date IS NOT NULL
  GROUP BY machine, date
),
numbered AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY machine ORDER BY date) AS INTEGER) AS streak
  FROM days WHERE taux > 5 + 1e-9 OR arret > 60 + 1e-9 OR efficacite < 80 - 1e-9
)
SELECT machine, min(date) AS debut, max(date) AS fin, CAST(count(*) AS INTEGER) AS jours, CAST(sum(cycles) AS BIGINT) AS cycles
FROM numbered GROUP BY machine, streak
