-- Readings after which the sensor is silent for 5 s of arrival time.
WITH r AS (SELECT DISTINCT seq, id, ts, vc, pt FROM readings WHERE vc IS NOT NULL), p AS (SELECT seq, id, pt, lead(pt) OVER (PARTITION BY id ORDER BY seq) AS next_pt FROM r)
SELECT seq, id, pt + INTERVAL 5 SECOND AS deadline FROM p
WHERE next_pt IS NULL OR next_pt >= pt + INTERVAL 5 SECOND
