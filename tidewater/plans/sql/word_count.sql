-- Occurrences of every distinct word (split at single spaces) over all note lines.
WITH t AS (
    SELECT CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM word_lines
), w AS (SELECT unnest(toks) AS word FROM t)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY word
