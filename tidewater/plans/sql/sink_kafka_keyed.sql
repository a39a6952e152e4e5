-- Every distinct raw reading line as message key and value.
SELECT 'water-levels' AS topic, encode(line) AS key, encode(line) AS value FROM (SELECT DISTINCT seq, line FROM reading_lines)
