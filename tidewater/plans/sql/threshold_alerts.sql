-- Every distinct reading with alert = level above 10 (null is never an alert).
SELECT seq, id, vc, coalesce(vc > 10, false) AS alert FROM (SELECT DISTINCT seq, id, vc FROM readings)
