-- Per sensor, every 5 consecutive readings as a window; incomplete tail dropped.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL), p AS (SELECT seq, id, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM r),
g AS (
    SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n, sum(vc) AS vc_sum
    FROM p GROUP BY id, (rn - 1) // 5
)
SELECT id, first_seq, last_seq, CAST(n AS BIGINT) AS n, CAST(vc_sum AS BIGINT) AS vc_sum FROM g WHERE n = 5
