-- Per sensor at each reading: the reading with the highest level so far, earliest on ties.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL), b AS (
    SELECT seq, id,
           max({'vc': vc, 'nseq': -seq, 'ts': ts, 'seq': seq}) OVER
               (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
    FROM r
)
SELECT seq, id, best.seq AS max_seq, best.ts AS ts, best.vc AS vc FROM b
