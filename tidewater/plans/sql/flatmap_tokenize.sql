-- Note lines split at single spaces, trailing empty tokens dropped.
WITH t AS (
    SELECT path, line_no,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM word_lines
)
SELECT path, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t
