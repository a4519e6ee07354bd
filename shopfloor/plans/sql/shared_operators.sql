WITH staff AS (
  SELECT DISTINCT machine, operateur FROM production_log WHERE machine IS NOT NULL AND operateur IS NOT NULL
),
sizes AS (SELECT machine, count(*) AS n FROM staff GROUP BY machine),
pairs AS (
  SELECT a.machine AS machine_a, b.machine AS machine_b, count(*) AS operateurs_communs
  FROM staff a JOIN staff b ON a.operateur = b.operateur AND a.machine < b.machine GROUP BY ALL
)
SELECT machine_a, machine_b, x.n AS operateurs_a, y.n AS operateurs_b, operateurs_communs,
       CAST(operateurs_communs AS DOUBLE) / (x.n + y.n - operateurs_communs) AS part_commune
FROM pairs JOIN sizes x ON x.machine = machine_a JOIN sizes y ON y.machine = machine_b
