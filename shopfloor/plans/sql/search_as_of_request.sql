WITH t AS (
  SELECT *,
         regexp_replace(date, '^\s+|\s+$', '', 'g') AS t_date,
         regexp_replace(quantite_produite, '^\s+|\s+$', '', 'g') AS t_quantite_produite,
         regexp_replace(defauts, '^\s+|\s+$', '', 'g') AS t_defauts,
         regexp_replace(temps_arret_min, '^\s+|\s+$', '', 'g') AS t_temps_arret_min,
         regexp_replace(maintenance_preventive, '^\s+|\s+$', '', 'g') AS t_maintenance_preventive,
         regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS t_temperature,
         regexp_replace(humidite, '^\s+|\s+$', '', 'g') AS t_humidite
  FROM production_raw
),
p AS (
  SELECT source_file, line_no, received_at, commentaire,
         CASE WHEN regexp_full_match(t_date, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(regexp_extract(t_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1) || '-' || lpad(regexp_extract(t_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(t_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 3), 2, '0') AS DATE) END AS date,
         machine,
         shift,
         operateur,
         CASE WHEN regexp_full_match(t_quantite_produite, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t_quantite_produite AS DOUBLE) >= -2147483648 AND TRY_CAST(t_quantite_produite AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(t_quantite_produite AS DOUBLE)) AS INTEGER) END AS quantite_produite,
         CASE WHEN regexp_full_match(t_defauts, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t_defauts AS DOUBLE) >= -2147483648 AND TRY_CAST(t_defauts AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(t_defauts AS DOUBLE)) AS INTEGER) END AS defauts,
         CASE WHEN regexp_full_match(t_temps_arret_min, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t_temps_arret_min AS DOUBLE) >= -2147483648 AND TRY_CAST(t_temps_arret_min AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(t_temps_arret_min AS DOUBLE)) AS INTEGER) END AS temps_arret_min,
         CASE WHEN lower(t_maintenance_preventive) IN ('true', 't', 'yes', 'y', '1') THEN TRUE WHEN lower(t_maintenance_preventive) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS maintenance_preventive,
         CASE WHEN lower(t_temperature) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(t_temperature, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_temperature AS DOUBLE) END AS temperature,
         CASE WHEN lower(t_humidite) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(t_humidite, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_humidite AS DOUBLE) END AS humidite
  FROM t
),
e AS (
  SELECT *,
         CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut,
         100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
  FROM p
),
r AS (
  SELECT request_id, requested_at,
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
         e.date, e.machine, e.shift, e.operateur, e.quantite_produite, e.defauts, e.temps_arret_min, e.maintenance_preventive, e.temperature, e.humidite, e.Taux_defaut, e.Efficacite
  FROM ok JOIN e
    ON (ok.m IS NULL OR e.machine = ok.m)
   AND (ok.s IS NULL OR e.shift = ok.s)
   AND (ok.d0 IS NULL OR e.date >= ok.d0)
   AND (ok.d1 IS NULL OR e.date <= ok.d1)
   AND e.received_at <= ok.requested_at
)
SELECT * FROM ranked WHERE rank <= 100
