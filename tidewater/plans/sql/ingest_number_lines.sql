-- Counter lines parsed as plain 32-bit integers, one row per distinct arrival.
WITH l AS (SELECT DISTINCT seq, pt, channel, line FROM number_lines),
p AS (
    SELECT seq, pt, channel,
           CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS n
    FROM l
)
SELECT seq, pt, channel, n, CASE WHEN n IS NULL THEN 'number' END AS error FROM p
