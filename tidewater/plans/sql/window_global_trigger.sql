-- Running count, sum and max per sensor, emitted at readings above 10.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL), a AS (
    SELECT seq, id, vc, count(*) OVER w AS n, sum(vc) OVER w AS vc_sum, max(vc) OVER w AS vc_max
    FROM r WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, id, CAST(n AS BIGINT) AS n, CAST(vc_sum AS BIGINT) AS vc_sum, vc_max FROM a WHERE vc > 10
