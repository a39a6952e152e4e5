-- Per sensor at each reading: the three highest levels so far, descending, duplicates kept.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL)
SELECT seq, id,
       list_slice(list_reverse_sort(list(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), 1, 3) AS top
FROM r
