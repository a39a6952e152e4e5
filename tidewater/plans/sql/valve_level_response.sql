-- For every valve command, the sensor's latest level within an hour before and within an hour after it.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL),
c AS (SELECT row_number() OVER () AS n, * FROM valve_commands),
b AS (SELECT c.n, arg_max(r.vc, (r.ts, r.seq)) AS level_before FROM c JOIN r ON r.id = c.sensor_id AND r.ts > c.ts - 3600 AND r.ts <= c.ts GROUP BY c.n),
a AS (SELECT c.n, arg_max(r.vc, (r.ts, r.seq)) AS level_after FROM c JOIN r ON r.id = c.sensor_id AND r.ts > c.ts AND r.ts <= c.ts + 3600 GROUP BY c.n)
SELECT cmd_id, sensor_id, ts, action, amount, level_before, level_after, CAST(level_after AS BIGINT) - level_before AS change
FROM c LEFT JOIN b USING (n) LEFT JOIN a USING (n)
