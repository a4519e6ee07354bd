SELECT w.machine, EXISTS (SELECT 1 FROM production_log l WHERE l.machine = w.machine) AS found
FROM (VALUES ('A001'), ('a001'), ('Z999')) AS w(machine)
