-- Per sensor at each reading: occurrences of its level so far.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL)
SELECT seq, id, vc, CAST(count(*) OVER (PARTITION BY id, vc ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n
FROM r
