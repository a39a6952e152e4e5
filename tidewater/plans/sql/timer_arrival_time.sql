-- Per sensor, one arrival-time timer per distinct pt + 5 s.
WITH r AS (SELECT DISTINCT seq, id, ts, vc, pt FROM readings WHERE vc IS NOT NULL)
SELECT DISTINCT id, pt + INTERVAL 5 SECOND AS fire_at FROM r
