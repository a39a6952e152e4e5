-- Default aggregate per sensor: readings, summed level and mean level.
WITH r AS (SELECT DISTINCT seq, id, vc FROM readings WHERE vc IS NOT NULL)
SELECT id, CAST(count(*) AS BIGINT) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum, avg(CAST(vc AS DOUBLE)) AS vc_avg
FROM r GROUP BY id
