-- Valid counter integers through the even and odd filters (sign kept by %).
WITH l AS (SELECT DISTINCT seq, line FROM number_lines),
v AS (
    SELECT seq, CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS n FROM l
)
SELECT seq, n, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS branch
FROM v WHERE n IS NOT NULL AND n % 2 IN (0, 1)
