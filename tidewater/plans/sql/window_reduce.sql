-- Per sensor and tumbling arrival-time window: own ts for one row, else latest arrival in ms; summed level.
WITH r AS (SELECT DISTINCT seq, id, ts, vc, pt FROM readings WHERE vc IS NOT NULL)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end,
       CASE WHEN count(*) = 1 THEN min(ts) ELSE epoch_us(max(pt)) // 1000 END AS ts, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, vc, ts, pt, CAST(floor(epoch_us(pt) / 10000000) AS BIGINT) * 10 AS s FROM r) GROUP BY id, s
