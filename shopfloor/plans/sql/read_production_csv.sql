SELECT source_file, line_no, date, machine, shift, operateur, quantite_produite, defauts, temps_arret_min, maintenance_preventive, temperature, humidite, commentaire FROM production_raw
