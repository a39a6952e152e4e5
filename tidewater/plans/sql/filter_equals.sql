-- Distinct readings of sensor 's1' (exact match), null levels kept.
SELECT DISTINCT seq, id, ts, vc FROM readings WHERE id = 's1'
