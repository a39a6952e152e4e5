-- Every distinct raw reading line as a message value for the readings topic.
SELECT 'water-levels' AS topic, encode(line) AS value FROM (SELECT DISTINCT seq, line FROM reading_lines)
