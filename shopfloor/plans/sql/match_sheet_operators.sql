WITH written AS (
  SELECT nom_operateur, count(*) AS lignes, lower(regexp_replace(strip_accents(nom_operateur), '\s', '', 'g')) AS letters
  FROM shift_sheets GROUP BY nom_operateur
),
known AS (
  SELECT lower(regexp_replace(strip_accents(operateur), '\s', '', 'g')) AS letters, min(operateur) AS operateur
  FROM production_log WHERE operateur IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT w.nom_operateur, k.operateur, levenshtein(w.letters, k.letters) AS distance FROM written w JOIN known k ON levenshtein(w.letters, k.letters) <= 2
),
counted AS (
  SELECT nom_operateur, distance, count(*) AS n, min(operateur) AS operateur FROM compared GROUP BY nom_operateur, distance
),
nearest AS (
  SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY nom_operateur ORDER BY distance) = 1
)
SELECT nom_operateur, lignes, CAST(distance AS INTEGER) AS distance, COALESCE(n, 0) AS candidats, CASE WHEN n = 1 THEN operateur END AS operateur
FROM written LEFT JOIN nearest USING (nom_operateur)
