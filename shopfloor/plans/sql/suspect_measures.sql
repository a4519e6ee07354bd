WITH measured AS (
  SELECT date, machine, shift, operateur, m.mesure, m.valeur
  FROM production_log, unnest([
    {'mesure': 'quantite_produite', 'valeur': CAST(quantite_produite AS DOUBLE)}, {'mesure': 'defauts', 'valeur': CAST(defauts AS DOUBLE)},
    {'mesure': 'temps_arret_min', 'valeur': CAST(temps_arret_min AS DOUBLE)}, {'mesure': 'temperature', 'valeur': temperature},
    {'mesure': 'humidite', 'valeur': humidite}
  ]) AS u(m)
  WHERE m.valeur IS NOT NULL AND NOT isnan(m.valeur)
),
centred AS (SELECT *, median(valeur) OVER (PARTITION BY machine, mesure) AS mediane FROM measured),
spread AS (SELECT *, median(abs(valeur - mediane)) OVER (PARTITION BY machine, mesure) AS ecart_median FROM centred)
SELECT * FROM spread WHERE ecart_median > 0 AND abs(valeur - mediane) > 10 * ecart_median + 1e-9
