SELECT machine,
       CAST(date_trunc('week', date) AS DATE) AS week,
       count(*) AS cycles,
       CAST(sum(temps_arret_min) AS BIGINT) AS downtime_total,
       avg(temps_arret_min) AS downtime_mean,
       CAST(count(*) FILTER (WHERE temps_arret_min > 0) AS DOUBLE) / count(*) AS share_with_downtime
FROM production_log
GROUP BY machine, CAST(date_trunc('week', date) AS DATE)
