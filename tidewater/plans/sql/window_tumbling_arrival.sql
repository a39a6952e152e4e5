-- Per sensor and tumbling 10 s arrival-time window: readings and summed level.
WITH r AS (SELECT DISTINCT seq, id, ts, vc, pt FROM readings WHERE vc IS NOT NULL)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, vc, ts, pt, CAST(floor(epoch_us(pt) / 10000000) AS BIGINT) * 10 AS s FROM r) GROUP BY id, s
