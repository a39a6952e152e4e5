-- At each word occurrence, the word's count so far in (path, line, position) order.
WITH t AS (
    SELECT path, line_no,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM word_lines
), w AS (
    SELECT path, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t
)
SELECT path, line_no, pos, word,
       CAST(count(*) OVER (PARTITION BY word ORDER BY path, line_no, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n
FROM w
