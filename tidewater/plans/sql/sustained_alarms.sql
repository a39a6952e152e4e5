-- Episodes above the alarm level that outlast 10 minutes of arrival time.
WITH r AS (
    SELECT DISTINCT r.seq, r.id, r.pt, r.vc, r.vc > s.alarm_level AS over
    FROM readings r JOIN sensors s ON s.sensor_id = r.id
    WHERE r.vc IS NOT NULL AND s.alarm_level IS NOT NULL
), e AS (
    SELECT *, count(*) FILTER (WHERE NOT over) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS episode
    FROM r
), f AS (
    SELECT *, first_value(pt) OVER (PARTITION BY id, episode ORDER BY seq) AS since FROM e
), g AS (
    SELECT id, episode, min(seq) AS seq, since, min(pt) FILTER (WHERE NOT over) AS ended,
           max(vc) FILTER (WHERE over AND pt < since + INTERVAL 10 MINUTE) AS peak, bool_or(over) AS any_over
    FROM f GROUP BY id, episode, since
)
SELECT seq, id, since, since + INTERVAL 10 MINUTE AS raised_at, peak
FROM g WHERE any_over AND (ended IS NULL OR ended >= since + INTERVAL 10 MINUTE)
