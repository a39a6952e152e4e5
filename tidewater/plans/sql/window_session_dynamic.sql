-- Per sensor, arrival-time sessions whose gap is the reading's ts seconds; spans merge transitively.
WITH r AS (SELECT DISTINCT seq, id, ts, vc, pt FROM readings WHERE vc IS NOT NULL AND ts > 0),
p AS (
    SELECT seq, id, epoch_us(pt) AS s, epoch_us(pt) + ts * 1000000 AS e,
           max(epoch_us(pt) + ts * 1000000) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM r
), q AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM p
)
SELECT id, make_timestamp(min(s)) AS session_start, make_timestamp(max(e)) AS session_end, CAST(count(*) AS BIGINT) AS n
FROM q GROUP BY id, sid
