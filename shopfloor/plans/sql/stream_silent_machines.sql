WITH lines AS (
  SELECT received_at,
         NULLIF(translate(regexp_replace(machine, '^\s+|\s+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS machine
  FROM production_raw
),
followed AS (
  SELECT DISTINCT machine, received_at AS last_received,
         lead(received_at) OVER (PARTITION BY machine ORDER BY received_at) AS next_received,
         (SELECT max(received_at) FROM production_raw) AS latest
  FROM lines
)
SELECT machine, last_received FROM followed
WHERE machine IS NOT NULL AND COALESCE(next_received, latest) > last_received + INTERVAL 24 HOURS
