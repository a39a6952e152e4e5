-- Readings whose level differs by more than 10 from the sensor's previous one (0 before the first).
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL), p AS (SELECT seq, id, vc, coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS previous FROM r)
SELECT seq, id, vc, CAST(previous AS INTEGER) AS previous FROM p WHERE abs(CAST(vc AS BIGINT) - previous) > 10
