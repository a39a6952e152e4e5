-- All sensors per tumbling 10 s event-time window: readings, summed and highest level.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum, max(vc) AS vc_max
FROM (SELECT vc, CAST(floor(ts / 10) AS BIGINT) * 10 AS s FROM r) GROUP BY s
