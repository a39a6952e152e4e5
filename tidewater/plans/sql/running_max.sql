-- Per sensor at each reading: highest level so far, time of the first reading.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL)
SELECT seq, id, first_value(ts) OVER w AS ts, max(vc) OVER w AS vc
FROM r WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
