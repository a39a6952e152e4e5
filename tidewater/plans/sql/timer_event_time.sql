-- Event-time timers (after 5 s, delay 3 s): each firing with the arrival it fires at.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings WHERE vc IS NOT NULL), m AS (
    SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 1000 - 3000 - 1 AS wm FROM r
), regs AS (SELECT seq, id, ts * 1000 + 5000 AS d FROM r),
g AS (SELECT id, d, min(seq) AS s1 FROM regs GROUP BY id, d),
f AS (
    SELECT g.id, g.d, (SELECT min(m.seq) FROM m WHERE m.seq >= g.s1 AND m.wm >= g.d) AS f1 FROM g
)
SELECT id, make_timestamp(d * 1000) AS deadline, f1 AS fire_seq FROM f WHERE f1 IS NOT NULL
UNION ALL
SELECT regs.id, make_timestamp(regs.d * 1000), regs.seq
FROM regs JOIN f ON regs.id = f.id AND regs.d = f.d WHERE f.f1 IS NOT NULL AND regs.seq > f.f1
