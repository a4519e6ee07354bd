SELECT r.request_id, r.machine_id AS machine,
       EXISTS (SELECT 1 FROM production_log l WHERE l.machine = r.machine_id) AS found
FROM api_requests r
WHERE r.endpoint = '/machines/{id}/details'
