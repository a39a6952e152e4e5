-- Per sensor tumbling 10 s counts of rows on time under a watermark with a 3 s delay.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL), w AS (
    SELECT seq, id, ts, vc,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 3000 - 1 AS wm_ms,
           (CAST(floor(ts / 10) AS BIGINT) * 10 + 10) * 1000 AS e
    FROM r
), c AS (
    SELECT *, CASE WHEN wm_ms IS NULL OR wm_ms < e - 1 THEN 'on_time'
                   WHEN wm_ms < e - 1 + 0 THEN 'late' ELSE 'too_late' END AS status
    FROM w
)
SELECT id, make_timestamp((e - 10000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM c WHERE status = 'on_time' GROUP BY id, e
