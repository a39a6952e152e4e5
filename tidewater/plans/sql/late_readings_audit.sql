-- Per sensor: readings on time, late and too late (delay 3 s, size 10 s, lateness 2 s).
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL), w AS (
    SELECT seq, id, ts, vc,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 3000 - 1 AS wm_ms,
           (CAST(floor(ts / 10) AS BIGINT) * 10 + 10) * 1000 AS e
    FROM r
), c AS (
    SELECT *, CASE WHEN wm_ms IS NULL OR wm_ms < e - 1 THEN 'on_time'
                   WHEN wm_ms < e - 1 + 2000 THEN 'late' ELSE 'too_late' END AS status
    FROM w
)
SELECT id, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE status = 'on_time') AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE status = 'late') AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE status = 'too_late') AS BIGINT) AS too_late
FROM c GROUP BY id
