-- The two most frequent water levels per sliding event-time window
-- (size 10 s, slide 5 s), ties to the lower level.
WITH r AS (
    SELECT DISTINCT seq, ts, vc FROM readings WHERE vc IS NOT NULL
), w AS (
    SELECT (CAST(floor(ts / 5) AS BIGINT) - k) * 5 AS s, vc
    FROM r CROSS JOIN (VALUES (0), (1)) AS o(k)
), c AS (
    SELECT s, vc, count(*) AS cnt FROM w GROUP BY s, vc
), ranked AS (
    SELECT s, vc, cnt, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, vc ASC) AS rk FROM c
)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end,
       CAST(rk AS INTEGER) AS rank, vc, CAST(cnt AS BIGINT) AS cnt
FROM ranked WHERE rk <= 2
