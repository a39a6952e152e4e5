-- Distinct readings with site and kind of the exactly matching registered sensor.
SELECT r.seq, r.id, r.vc, s.site, s.kind
FROM (SELECT DISTINCT seq, id, vc FROM readings) r LEFT JOIN sensors s ON s.sensor_id = r.id
