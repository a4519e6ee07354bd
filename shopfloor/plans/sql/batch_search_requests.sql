WITH e AS (
  SELECT *,
         CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut,
         100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
  FROM production_log
),
r AS (
  SELECT request_id,
         NULLIF(machine, '') AS m, NULLIF(shift, '') AS s,
         NULLIF(date_from, '') AS t0, NULLIF(date_to, '') AS t1
  FROM api_requests
  WHERE endpoint = '/search/'
),
v AS (
  SELECT *,
         CASE WHEN regexp_full_match(t0, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t0 AS DATE) END AS d0,
         CASE WHEN regexp_full_match(t1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t1 AS DATE) END AS d1
  FROM r
),
ok AS (
  SELECT * FROM v WHERE (t0 IS NULL OR d0 IS NOT NULL) AND (t1 IS NULL OR d1 IS NOT NULL)
),
ranked AS (
  SELECT ok.request_id,
         CAST(row_number() OVER (PARTITION BY ok.request_id ORDER BY e.date ASC NULLS FIRST, e.machine ASC NULLS FIRST, e.shift ASC NULLS FIRST, e.operateur ASC NULLS FIRST, e.quantite_produite ASC NULLS FIRST, e.defauts ASC NULLS FIRST, e.temps_arret_min ASC NULLS FIRST, e.maintenance_preventive ASC NULLS FIRST, e.temperature ASC NULLS FIRST, e.humidite ASC NULLS FIRST) AS INTEGER) AS rank,
         e.*
  FROM ok JOIN e
    ON (ok.m IS NULL OR e.machine = ok.m)
   AND (ok.s IS NULL OR e.shift = ok.s)
   AND (ok.d0 IS NULL OR e.date >= ok.d0)
   AND (ok.d1 IS NULL OR e.date <= ok.d1)
)
SELECT * FROM ranked WHERE rank <= 100
