-- Distinct readings as id,ts,vc lines in their UTC arrival-hour folder.
SELECT strftime(pt, '%Y-%m-%d %H') AS bucket, id || ',' || CAST(ts AS VARCHAR) || ',' || coalesce(CAST(vc AS VARCHAR), '') AS line
FROM (SELECT DISTINCT seq, id, ts, vc, pt FROM readings)
