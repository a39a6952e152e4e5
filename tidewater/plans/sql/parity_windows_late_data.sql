-- Counter integers by parity in tumbling 10 s windows under the idle-aware watermark, lateness 2 s.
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
           min(m) FILTER (WHERE m IS NOT NULL AND (c = channel OR epoch_us(pt) - epoch_us(lp) < 5000000)) - 1 AS cand,
           count(*) FILTER (WHERE m IS NOT NULL AND (c = channel OR epoch_us(pt) - epoch_us(lp) < 5000000)) AS active
    FROM x GROUP BY seq, pt, channel, n, et_ms
), p AS (
    SELECT *, max(cand) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wm_ms,
              max(cand) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms
    FROM a
), c AS (
    SELECT seq, CAST(n % 2 AS INTEGER) AS parity, (et_ms - (((et_ms % 10000) + 10000) % 10000)) + 10000 AS e, seen_ms
    FROM p
), k AS (
    SELECT *, CASE WHEN seen_ms IS NULL OR seen_ms < e - 1 THEN 'on_time'
                   WHEN seen_ms < e - 1 + 2000 THEN 'late' ELSE 'too_late' END AS status
    FROM c
), o AS (SELECT parity, e, count(*) AS n FROM k WHERE status = 'on_time' GROUP BY parity, e),
lr AS (
    SELECT parity, e, seq,
           count(*) OVER (PARTITION BY parity, e ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ln
    FROM k WHERE status = 'late'
)
SELECT parity, make_timestamp((e - 10000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       CAST(NULL AS BIGINT) AS fire_seq, CAST(n AS BIGINT) AS n FROM o
UNION ALL
SELECT l.parity, make_timestamp((l.e - 10000) * 1000), make_timestamp(l.e * 1000), l.seq, CAST(coalesce(o.n, 0) + l.ln AS BIGINT)
FROM lr AS l LEFT JOIN o ON o.parity = l.parity AND o.e = l.e
