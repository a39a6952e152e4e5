-- Per sensor, at every 2nd reading, the aggregate of its last 5 readings at most.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL), p AS (
    SELECT seq, id, row_number() OVER w AS rn,
           min(seq) OVER f AS first_seq, count(*) OVER f AS n, sum(vc) OVER f AS vc_sum
    FROM r
    WINDOW w AS (PARTITION BY id ORDER BY seq),
           f AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT id, seq AS last_seq, first_seq, CAST(n AS BIGINT) AS n, CAST(vc_sum AS BIGINT) AS vc_sum FROM p WHERE rn % 2 = 0
