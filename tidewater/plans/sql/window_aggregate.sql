-- Per sensor and tumbling arrival-time window: level sum as text.
WITH r AS (SELECT DISTINCT seq, id, ts, vc, pt FROM readings WHERE vc IS NOT NULL)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, CAST(sum(vc) AS VARCHAR) AS result
FROM (SELECT id, vc, ts, pt, CAST(floor(epoch_us(pt) / 10000000) AS BIGINT) * 10 AS s FROM r) GROUP BY id, s
