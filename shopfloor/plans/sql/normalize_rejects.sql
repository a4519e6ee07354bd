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
unused AS (
  SELECT *,
         CAST(defauts AS DOUBLE) / NULLIF(CAST(quantite_produite AS DOUBLE), 0) * 100 AS Taux_defaut,
         100.0 - CAST(temps_arret_min AS DOUBLE) / 8.0 AS Efficacite
  FROM p
)
SELECT source_file, line_no, 'date' AS column_name, date AS raw_value
FROM t
WHERE date IS NOT NULL AND t_date <> '' AND (CASE WHEN regexp_full_match(t_date, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(regexp_extract(t_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1) || '-' || lpad(regexp_extract(t_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(t_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 3), 2, '0') AS DATE) END) IS NULL
UNION ALL
SELECT source_file, line_no, 'quantite_produite' AS column_name, quantite_produite AS raw_value
FROM t
WHERE quantite_produite IS NOT NULL AND t_quantite_produite <> '' AND (CASE WHEN regexp_full_match(t_quantite_produite, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t_quantite_produite AS DOUBLE) >= -2147483648 AND TRY_CAST(t_quantite_produite AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(t_quantite_produite AS DOUBLE)) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, line_no, 'defauts' AS column_name, defauts AS raw_value
FROM t
WHERE defauts IS NOT NULL AND t_defauts <> '' AND (CASE WHEN regexp_full_match(t_defauts, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t_defauts AS DOUBLE) >= -2147483648 AND TRY_CAST(t_defauts AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(t_defauts AS DOUBLE)) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, line_no, 'temps_arret_min' AS column_name, temps_arret_min AS raw_value
FROM t
WHERE temps_arret_min IS NOT NULL AND t_temps_arret_min <> '' AND (CASE WHEN regexp_full_match(t_temps_arret_min, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(t_temps_arret_min AS DOUBLE) >= -2147483648 AND TRY_CAST(t_temps_arret_min AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(t_temps_arret_min AS DOUBLE)) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, line_no, 'maintenance_preventive' AS column_name, maintenance_preventive AS raw_value
FROM t
WHERE maintenance_preventive IS NOT NULL AND t_maintenance_preventive <> '' AND (CASE WHEN lower(t_maintenance_preventive) IN ('true', 't', 'yes', 'y', '1') THEN TRUE WHEN lower(t_maintenance_preventive) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END) IS NULL
UNION ALL
SELECT source_file, line_no, 'temperature' AS column_name, temperature AS raw_value
FROM t
WHERE temperature IS NOT NULL AND t_temperature <> '' AND (CASE WHEN lower(t_temperature) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(t_temperature, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_temperature AS DOUBLE) END) IS NULL
UNION ALL
SELECT source_file, line_no, 'humidite' AS column_name, humidite AS raw_value
FROM t
WHERE humidite IS NOT NULL AND t_humidite <> '' AND (CASE WHEN lower(t_humidite) = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(t_humidite, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_humidite AS DOUBLE) END) IS NULL
