-- 's1' readings give their level; 's2' readings give time then level; as text.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE id IN ('s1', 's2'))
SELECT seq, CAST(0 AS INTEGER) AS pos, CAST(vc AS VARCHAR) AS value FROM r WHERE id = 's1'
UNION ALL
SELECT seq, CAST(0 AS INTEGER) AS pos, CAST(ts AS VARCHAR) AS value FROM r WHERE id = 's2'
UNION ALL
SELECT seq, CAST(1 AS INTEGER) AS pos, CAST(vc AS VARCHAR) AS value FROM r WHERE id = 's2'
