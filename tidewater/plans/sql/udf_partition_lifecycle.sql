-- Valid counter integers plus one, as 64-bit integers.
WITH l AS (SELECT DISTINCT seq, line FROM number_lines),
v AS (SELECT seq, CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS n FROM l)
SELECT seq, CAST(n AS BIGINT) + 1 AS v FROM v WHERE n IS NOT NULL
