-- Every distinct reading routed to 's1', 's2' or 'main' by exact id.
SELECT seq, id, ts, vc, CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS route
FROM (SELECT DISTINCT seq, id, ts, vc FROM readings)
