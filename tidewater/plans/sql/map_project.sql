-- Each distinct reading arrival mapped to its sensor id.
SELECT DISTINCT seq, id FROM readings
