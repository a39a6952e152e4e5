-- The two sensors with the most alerts (vc > 10) per sliding event-time
-- window (size 10 s, slide 5 s), ties to the lower id.
WITH r AS (
    SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL
), w AS (
    SELECT (CAST(floor(ts / 5) AS BIGINT) - k) * 5 AS s, id
    FROM r CROSS JOIN (VALUES (0), (1)) AS o(k)
    WHERE vc > 10
), c AS (
    SELECT s, id, count(*) AS alerts FROM w GROUP BY s, id
), ranked AS (
    SELECT s, id, alerts,
           row_number() OVER (PARTITION BY s ORDER BY alerts DESC, id COLLATE "C" ASC) AS rk
    FROM c
)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end,
       CAST(rk AS INTEGER) AS rank, id, CAST(alerts AS BIGINT) AS alerts
FROM ranked WHERE rk <= 2
