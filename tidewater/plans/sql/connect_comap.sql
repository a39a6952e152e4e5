-- Levels as text and raw lines, each tagged with its side.
SELECT 'readings' AS side, CAST(vc AS VARCHAR) AS value FROM readings
UNION ALL
SELECT 'lines' AS side, line AS value FROM reading_lines
