WITH marked AS (
  SELECT *, COALESCE(requested_at > lag(requested_at) OVER w + INTERVAL 30 MINUTES, TRUE) AS opens
  FROM api_requests WINDOW w AS (PARTITION BY client_addr ORDER BY requested_at, request_id)
),
numbered AS (
  SELECT *, count_if(opens) OVER (PARTITION BY client_addr ORDER BY requested_at, request_id ROWS UNBOUNDED PRECEDING) AS visit FROM marked
),
visits AS (
  SELECT client_addr, min(requested_at) AS debut, max(requested_at) AS fin, count(*) AS requetes,
         list(endpoint ORDER BY requested_at, request_id) AS routes
  FROM numbered GROUP BY client_addr, visit
)
SELECT *, count(*) OVER (PARTITION BY routes) AS sessions_identiques FROM visits
