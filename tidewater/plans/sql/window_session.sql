-- Per sensor, arrival-time sessions with a 5 s gap (touching spans merge).
WITH r AS (SELECT DISTINCT seq, id, ts, vc, pt FROM readings WHERE vc IS NOT NULL), p AS (
    SELECT seq, id, vc, epoch_us(pt) AS s, lag(epoch_us(pt)) OVER (PARTITION BY id ORDER BY seq) AS ps FROM r
), q AS (
    SELECT *, sum(CASE WHEN ps IS NULL OR s > ps + 5000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM p
)
SELECT id, make_timestamp(min(s)) AS session_start, make_timestamp(max(s) + 5000000) AS session_end,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM q GROUP BY id, sid
