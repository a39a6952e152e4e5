-- Default user functions: readings of 's1' (exact), value and group key both the id.
SELECT DISTINCT seq, id AS group_key, id AS value FROM readings WHERE id = 's1'
