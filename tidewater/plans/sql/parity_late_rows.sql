-- Counter integers too late for their parity window (idle-aware watermark, size 10 s, lateness 2 s).
WITH l AS (SELECT DISTINCT seq, pt, channel, line FROM number_lines),
v AS (
    SELECT seq, pt, channel, n, CAST(n AS BIGINT) * 1000 AS et_ms FROM (
        SELECT seq, pt, channel, CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS n
        FROM l
    ) WHERE n IS NOT NULL
), ch AS (SELECT DISTINCT channel AS c FROM v),
x AS (
    SELECT v.seq, v.pt, v.channel, v.n, v.et_ms, ch.c,
           max(CASE WHEN v.channel = ch.c THEN v.et_ms END) OVER (PARTITION BY ch.c ORDER BY v.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
           max(CASE WHEN v.channel = ch.c THEN v.pt END) OVER (PARTITION BY ch.c ORDER BY v.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lp
    FROM v CROSS JOIN ch
), a AS (
    SELECT seq, pt, channel, n, et_ms,
           min(m) FILTER (WHERE m IS NOT NULL AND (c = channel OR epoch_us(pt) - epoch_us(lp) < 5000000)) - 1 AS cand
    FROM x GROUP BY seq, pt, channel, n, et_ms
), p AS (
    SELECT *, max(cand) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms FROM a
), k AS (
    SELECT seq, channel, n, seen_ms, (et_ms - (((et_ms % 10000) + 10000) % 10000)) + 10000 AS e FROM p
)
SELECT seq, channel, n, CAST(n % 2 AS INTEGER) AS parity FROM k WHERE seen_ms IS NOT NULL AND seen_ms >= e - 1 + 2000
