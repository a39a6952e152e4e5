-- Per site (null for unregistered ids) and tumbling 10 s event-time window.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL)
SELECT s.site, to_timestamp(w) AS window_start, to_timestamp(w + 10) AS window_end,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum, max(vc) AS vc_max
FROM (SELECT id, vc, CAST(floor(ts / 10) AS BIGINT) * 10 AS w FROM r) x LEFT JOIN sensors s ON s.sensor_id = x.id
GROUP BY s.site, w
