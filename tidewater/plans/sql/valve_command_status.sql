-- Every command's latest send, and whether it was acknowledged.
WITH c AS (
    SELECT *, count(*) OVER (PARTITION BY cmd_id) AS sends,
           row_number() OVER (PARTITION BY cmd_id ORDER BY ts DESC, amount DESC NULLS LAST, action DESC, sensor_id DESC) AS place
    FROM valve_commands
), a AS (SELECT cmd_id, min(ack_ts) FILTER (WHERE upper(status) = 'OK') AS done_ts FROM valve_acks GROUP BY cmd_id)
SELECT c.cmd_id, sensor_id, action, amount, sends, ts AS sent_ts,
       CASE WHEN done_ts IS NOT NULL THEN 'done' WHEN a.cmd_id IS NOT NULL THEN 'failed' ELSE 'open' END AS status, done_ts
FROM c LEFT JOIN a ON a.cmd_id = c.cmd_id WHERE place = 1
