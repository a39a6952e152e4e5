-- Command/acknowledgement pairs per (action, status): pairs, commands, mean delay.
SELECT c.action, a.status, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(DISTINCT c.cmd_id) AS BIGINT) AS commands,
       avg(CAST(a.ack_ts - c.ts AS DOUBLE)) AS avg_delay_s
FROM valve_commands c JOIN valve_acks a ON c.cmd_id = a.cmd_id
GROUP BY c.action, a.status
