WITH t AS (
  SELECT *,
         regexp_replace(date, '^\s+|\s+$', '', 'g') AS t_date,
         regexp_replace(quantite_produite, '^\s+|\s+$', '', 'g') AS t_quantite_produite,
         regexp_replace(defauts, '^\s+|\s+$', '', 'g') AS t_defauts,
         regexp_replace(temps_arret_min, '^\s+|\s+$', '', 'g') AS t_temps_arret_min,
         regexp_replace(maintenance_preventive, '^\s+|\s+$', '', 'g') AS t_maintenance_preventive,
         regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS t_temperature,
         regexp_replace(humidite, '^\s+|\s+$', '', 'g') AS t_humidite
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM production_raw)
),
p AS (
  SELECT source_file, line_no, received_at, commentaire,
         CASE WHEN regexp_full_match(t_date, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(regexp_extract(t_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1) || '-' || lpad(regexp_extract(t_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(t_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 3), 2, '0') AS DATE) END AS date,
         NULLIF(translate(regexp_replace(machine, '^\s+|\s+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS machine,
         CASE lower(strip_accents(regexp_replace(shift, '^\s+|\s+$', '', 'g')))
           WHEN 'matin' THEN 'Matin' WHEN 'apres-midi' THEN 'Après-midi' WHEN 'nuit' THEN 'Nuit' END AS shift,
         operateur,
         CASE WHEN regexp_full_match(t_quantite_produite, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t_quantite_produite AS DOUBLE) >= -2147483648 AND TRY_CAST(t_quantite_produite AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(t_quantite_produite AS DOUBLE)) AS INTEGER) END AS quantite_produite,
         CASE WHEN regexp_full_match(t_defauts, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t_defauts AS DOUBLE) >= -2147483648 AND TRY_CAST(t_defauts AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(t_defauts AS DOUBLE)) AS INTEGER) END AS defauts,
         CASE WHEN regexp_full_match(t_temps_arret_min, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t_temps_arret_min AS DOUBLE) >= -2147483648 AND TRY_CAST(t_temps_arret_min AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(t_temps_arret_min AS DOUBLE)) AS INTEGER) END AS temps_arret_min,
         CASE WHEN lower(t_maintenance_preventive) IN ('true', 't', 'yes', 'y', '1') THEN TRUE WHEN lower(t_maintenance_preventive) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS maintenance_preventive,
         CASE WHEN lower(t_temperature) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(t_temperature, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_temperature AS DOUBLE) END AS temperature,
         CASE WHEN lower(t_humidite) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(t_humidite, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_humidite AS DOUBLE) END AS humidite
  FROM t
)
SELECT source_file, line_no, date, machine, shift, operateur, quantite_produite, defauts, temps_arret_min, maintenance_preventive, temperature, humidite FROM p
