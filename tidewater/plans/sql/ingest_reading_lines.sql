-- Landed reading lines parsed and validated, one row per distinct arrival.
WITH l AS (
    SELECT DISTINCT seq, pt, gateway, line FROM reading_lines
), f AS (
    SELECT seq, pt, gateway,
           CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fs
    FROM l
), p AS (
    SELECT seq, pt, gateway, fs[1] AS id_raw,
           CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS ts_raw,
           CASE WHEN regexp_full_match(fs[3], '[+-]?[0-9]+') THEN TRY_CAST(fs[3] AS INTEGER) END AS vc_raw,
           len(fs) AS n
    FROM f
), e AS (
    SELECT *, CASE WHEN n < 3 THEN 'fields' WHEN ts_raw IS NULL THEN 'ts' WHEN vc_raw IS NULL THEN 'vc' END AS error
    FROM p
)
SELECT seq, pt, gateway,
       CASE WHEN error IS NULL THEN id_raw END AS id,
       CASE WHEN error IS NULL THEN ts_raw END AS ts,
       CASE WHEN error IS NULL THEN vc_raw END AS vc,
       error
FROM e
