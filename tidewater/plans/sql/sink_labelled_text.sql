-- Distinct readings in printable form, prefixed by their stream label.
WITH r AS (
    SELECT DISTINCT seq, id, ts, vc, CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS label
    FROM readings
)
SELECT label, label || '> ' || 'WaterSensor{id=''' || id || ''', ts=' || CAST(ts AS VARCHAR) || ', vc=' || coalesce(CAST(vc AS VARCHAR), 'null') || '}' AS line
FROM r
