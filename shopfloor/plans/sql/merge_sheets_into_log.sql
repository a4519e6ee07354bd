SELECT 'log' AS origine, date, machine, shift, operateur, quantite_produite, defauts, temps_arret_min,
       maintenance_preventive, temperature, humidite, CAST(NULL AS VARCHAR) AS produit
FROM production_log
UNION ALL
SELECT 'feuille', s.date, s.machine, s.equipe, s.nom_operateur, s.quantite_produite, s.defauts, s.temps_arret_min,
       NULL, NULL, NULL, s.produit
FROM shift_sheets s
WHERE NOT EXISTS (SELECT 1 FROM production_log l WHERE l.date = s.date AND l.machine = s.machine)
