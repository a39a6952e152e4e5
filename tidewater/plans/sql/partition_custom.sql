-- Valid counter integers with partition n mod 2, taken non-negative.
WITH l AS (SELECT DISTINCT seq, line FROM number_lines),
v AS (
    SELECT seq, CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS n FROM l
)
SELECT seq, n, CAST(((n % 2) + 2) % 2 AS INTEGER) AS part FROM v WHERE n IS NOT NULL
