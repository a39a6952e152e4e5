-- Distinct valid readings of the topic with the time of their first record.
WITH m AS (
    SELECT "timestamp" AS pt, try(decode(value)) AS line FROM feed_messages
), f AS (
    SELECT pt, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fs
    FROM m WHERE line IS NOT NULL
), r AS (
    SELECT fs[1] AS id, pt,
           CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS ts,
           CASE WHEN regexp_full_match(fs[3], '[+-]?[0-9]+') THEN TRY_CAST(fs[3] AS INTEGER) END AS vc
    FROM f WHERE len(fs) >= 3
)
SELECT id, ts, vc, min(pt) AS pt FROM r WHERE ts IS NOT NULL AND vc IS NOT NULL GROUP BY id, ts, vc
