-- Levels per sensor and hour of event time, over all valid reading lines.
WITH l AS (
    SELECT DISTINCT seq, line FROM reading_lines
), f AS (
    SELECT seq, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fs
    FROM l
), r AS (
    SELECT seq, fs[1] AS id,
           CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS ts,
           CASE WHEN regexp_full_match(fs[3], '[+-]?[0-9]+') THEN TRY_CAST(fs[3] AS INTEGER) END AS vc
    FROM f WHERE len(fs) >= 3
)
SELECT id, ts - ((ts % 3600) + 3600) % 3600 AS hour_ts, count(*) AS n,
       arg_min(vc, (ts, seq)) AS vc_first, arg_max(vc, (ts, seq)) AS vc_last, min(vc) AS vc_min, max(vc) AS vc_max,
       CAST(sum(vc) AS DOUBLE) / count(*) AS vc_avg
FROM r WHERE ts IS NOT NULL AND vc IS NOT NULL GROUP BY id, hour_ts
