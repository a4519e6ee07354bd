SELECT count(*) AS data_records FROM production_log
