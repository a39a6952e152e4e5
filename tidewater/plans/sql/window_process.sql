-- Per sensor and tumbling arrival-time window: row count and every reading by seq.
WITH r AS (SELECT DISTINCT seq, id, ts, vc, pt FROM readings WHERE vc IS NOT NULL)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, CAST(count(*) AS BIGINT) AS n,
       list({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY seq) AS readings
FROM (SELECT seq, id, vc, ts, CAST(floor(epoch_us(pt) / 10000000) AS BIGINT) * 10 AS s FROM r) GROUP BY id, s
