-- Jump alerts (limit 10) whose remembered level expires after 10 s of arrival-time silence.
WITH r AS (SELECT DISTINCT seq, id, ts, vc, pt FROM readings WHERE vc IS NOT NULL), p AS (
    SELECT seq, id, vc,
           lag(vc) OVER (PARTITION BY id ORDER BY seq) AS pv,
           lag(pt) OVER (PARTITION BY id ORDER BY seq) AS ppt, pt
    FROM r
), q AS (
    SELECT seq, id, vc,
           CASE WHEN ppt IS NOT NULL AND epoch_us(pt) - epoch_us(ppt) < 10000000 THEN pv ELSE 0 END AS previous
    FROM p
)
SELECT seq, id, vc, CAST(previous AS INTEGER) AS previous FROM q WHERE abs(CAST(vc AS BIGINT) - previous) > 10
