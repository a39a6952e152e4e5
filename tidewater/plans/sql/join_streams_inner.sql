-- Every valve command row paired with every acknowledgement of its command id.
SELECT c.cmd_id, c.sensor_id, c.ts, c.action, c.amount, a.ack_ts, a.status, a.attempt
FROM valve_commands c JOIN valve_acks a ON c.cmd_id = a.cmd_id
