-- Periods with three sensors of a site or more above their alarm levels: counted anew at every second in which a sensor changes.
WITH l AS (SELECT id, ts, arg_max(vc, seq) AS vc FROM readings WHERE vc IS NOT NULL GROUP BY id, ts),
h AS (SELECT id, ts, vc, least(ts + 21600, lead(ts) OVER (PARTITION BY id ORDER BY ts)) AS until FROM l),
o AS (SELECT site, id, ts, until FROM h JOIN sensors ON sensor_id = id WHERE vc > alarm_level),
t AS (SELECT site, ts AS t FROM o UNION SELECT site, until FROM o),
n AS (SELECT t.site, t, count(DISTINCT id) AS now FROM t LEFT JOIN o ON o.site = t.site AND o.ts <= t AND t < o.until GROUP BY t.site, t),
f AS (SELECT *, now >= 3 AS flood, coalesce(lag(now) OVER w, 0) >= 3 AS was, lead(t) OVER w AS following FROM n WINDOW w AS (PARTITION BY site ORDER BY t)),
g AS (SELECT *, count(*) FILTER (WHERE flood AND NOT was) OVER (PARTITION BY site ORDER BY t) AS period FROM f),
p AS (SELECT site, min(t) AS start_ts, max(following) AS end_ts, max(now) AS peak_sensors FROM g WHERE flood GROUP BY site, period)
SELECT p.site, start_ts, end_ts, peak_sensors, count(DISTINCT id) AS sensors
FROM p JOIN o ON o.site = p.site AND o.ts < end_ts AND o.until > start_ts
GROUP BY ALL
