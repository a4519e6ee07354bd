WITH required(missing_column, pos) AS (
  VALUES ('date', 1), ('machine', 2), ('shift', 3), ('operateur', 4), ('quantite_produite', 5),
         ('defauts', 6), ('temps_arret_min', 7), ('maintenance_preventive', 8), ('temperature', 9),
         ('humidite', 10)
),
sources(table_name) AS (
  VALUES ('production_log'), ('production_raw'), ('shift_sheets')
)
SELECT s.table_name, r.missing_column
FROM sources s, required r
WHERE NOT EXISTS (
  SELECT 1 FROM information_schema.columns c
  WHERE c.table_name = s.table_name AND c.column_name = r.missing_column
)
