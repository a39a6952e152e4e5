-- Per sensor: the average level so far.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL)
SELECT seq, id, CAST(sum(vc) OVER w AS DOUBLE) / count(*) OVER w AS vc_avg
FROM r WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
