-- Command sends with no acknowledgement in [ts, ts + 5 s).
SELECT c.cmd_id, c.sensor_id, c.ts, c.ts + 5 AS deadline
FROM valve_commands c
WHERE NOT EXISTS (
    SELECT 1 FROM valve_acks a WHERE a.cmd_id = c.cmd_id AND a.ack_ts >= c.ts AND a.ack_ts < c.ts + 5
)
