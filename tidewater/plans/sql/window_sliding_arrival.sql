-- Per sensor and sliding arrival-time window (10 s every 5 s): readings.
WITH r AS (SELECT DISTINCT seq, id, ts, vc, pt FROM readings WHERE vc IS NOT NULL)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, CAST(count(*) AS BIGINT) AS n
FROM (SELECT id, (CAST(floor(epoch_us(pt) / 5000000) AS BIGINT) - k) * 5 AS s FROM r CROSS JOIN (VALUES (0), (1)) AS o(k))
GROUP BY id, s
