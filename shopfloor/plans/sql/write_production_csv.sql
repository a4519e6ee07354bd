SELECT date, machine, shift, operateur, quantite_produite, defauts, temps_arret_min, maintenance_preventive, temperature, humidite FROM production_log
