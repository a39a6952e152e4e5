-- Tumbling 10 s windows with 2 s allowed lateness: on-time firing, then one per late row.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL), w AS (
    SELECT seq, id, ts, vc,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 0 - 1 AS wm_ms,
           (CAST(floor(ts / 10) AS BIGINT) * 10 + 10) * 1000 AS e
    FROM r
), c AS (
    SELECT *, CASE WHEN wm_ms IS NULL OR wm_ms < e - 1 THEN 'on_time'
                   WHEN wm_ms < e - 1 + 2000 THEN 'late' ELSE 'too_late' END AS status
    FROM w
)
, o AS (SELECT id, e, count(*) AS n, sum(vc) AS vc_sum FROM c WHERE status = 'on_time' GROUP BY id, e),
l AS (
    SELECT id, e, seq,
           count(*) OVER (PARTITION BY id, e ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ln,
           sum(vc) OVER (PARTITION BY id, e ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ls
    FROM c WHERE status = 'late'
)
SELECT id, make_timestamp((e - 10000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       CAST(NULL AS BIGINT) AS fire_seq, CAST(n AS BIGINT) AS n, CAST(vc_sum AS BIGINT) AS vc_sum FROM o
UNION ALL
SELECT l.id, make_timestamp((l.e - 10000) * 1000), make_timestamp(l.e * 1000), l.seq,
       CAST(coalesce(o.n, 0) + l.ln AS BIGINT), CAST(coalesce(o.vc_sum, 0) + l.ls AS BIGINT)
FROM l LEFT JOIN o ON o.id = l.id AND o.e = l.e
