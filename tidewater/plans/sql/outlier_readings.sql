-- Readings farther from their sensor's median level than six times the median distance from it.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings),
u AS (SELECT id, median(vc) AS usual FROM r WHERE vc IS NOT NULL GROUP BY id),
s AS (SELECT id, usual, median(abs(vc - usual)) AS spread FROM r JOIN u USING (id) WHERE vc IS NOT NULL GROUP BY id, usual)
SELECT seq, id, ts, vc, usual, spread FROM r JOIN s USING (id) WHERE abs(vc - usual) > 6 * spread
