SELECT DISTINCT machine FROM production_log
