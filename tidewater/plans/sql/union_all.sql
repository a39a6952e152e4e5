-- Levels, valve amounts and counter lines (cast as plain integers) in one stream.
SELECT 'readings' AS source, vc AS v FROM readings
UNION ALL
SELECT 'valve_commands' AS source, amount AS v FROM valve_commands
UNION ALL
SELECT 'number_lines' AS source,
       CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS v
FROM number_lines
