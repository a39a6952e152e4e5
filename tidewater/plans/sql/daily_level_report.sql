-- Levels hold until the sensor's next reading, 6 hours at most; per UTC day their mean over time, the highest, and seconds above the alarm level.
WITH l AS (SELECT id, ts, arg_max(vc, seq) AS vc FROM readings WHERE vc IS NOT NULL GROUP BY id, ts),
h AS (SELECT id, ts, vc, least(ts + 21600, lead(ts) OVER (PARTITION BY id ORDER BY ts)) AS until FROM l),
d AS (SELECT *, unnest(generate_series(ts - (ts % 86400 + 86400) % 86400, until - 1, 86400)) AS day_ts FROM h),
s AS (SELECT *, least(until, day_ts + 86400) - greatest(ts, day_ts) AS seconds FROM d)
SELECT id, day_ts, CAST(sum(seconds) AS BIGINT) AS covered_s, CAST(sum(seconds * vc) AS DOUBLE) / CAST(sum(seconds) AS DOUBLE) AS level_avg,
       max(vc) AS level_max,
       CAST(sum(CASE WHEN vc > alarm_level THEN seconds WHEN alarm_level IS NOT NULL THEN 0 END) AS BIGINT) AS above_s
FROM s LEFT JOIN sensors ON sensor_id = id
GROUP BY id, day_ts
