"""The dataset manifest against a plain recursion over small tables."""

from __future__ import annotations

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from tidewater.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree int, place string, leaves int"


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def fold(level, at, value):
    """The root of ``level``, the siblings of its node ``at``, and the root with ``value`` in that place."""
    siblings = []
    while len(level) > 1:
        run = at // 8 * 8
        others = level[run:run + 8]
        siblings += others[:at - run] + others[at - run + 1:]
        value = H(*others[:at - run], value, *others[at - run + 1:])
        level, at = [H(*level[i:i + 8]) for i in range(0, len(level), 8)], at // 8
    return level[0], siblings, value


def expected(rows):
    changed = lambda r: r[1] and "".join(c.lower() if c.isascii() else c for c in r[1]) \
        if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0 else r[1]
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted([(r[0] is not None, r[0] or 0, leaf(r, r[1]), leaf(r, changed(r)), r[0]) for r in rows if r[2] == lang])
              for lang in langs]
    subroots = [fold([m[2] for m in g], 0, "")[0] for g in groups]
    out = []
    for t, group in enumerate(groups):
        for i, (_, _, own, received, doc_id) in enumerate(group):
            subroot, low, value = fold([m[2] for m in group], i, received)
            root, high, value = fold(subroots, t, value)
            out.append((doc_id, own, subroot, root, H(*low, *high), value, value == root))
    return out


def check(spark, tmp_path, rows):
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    found = [tuple(r) for r in manifest.document_proofs(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)
    return found


def row(i, text, lang, source="s"):
    return i, text, lang, source, None if text is None else len(text), 1, "p", 2


def test_proofs_equal_a_plain_recursion(spark, tmp_path):
    rng = random.Random(5)
    rows = [row(i, rng.choice(["Aé B", "", None, "low", "x" * 5000]), rng.choice(["en"] * 8 + ["fr", "é", None, "zh"]),
                rng.choice(["a", None])) for i in rng.sample(range(-50, 3000), 700)]
    rows += [row(5000, "Alone", "la"), row(None, "No id", "en"), row(None, "No id", "en"), rows[3], rows[3]]
    found = check(spark, tmp_path, rows)
    assert {r[-1] for r in found} == {True, False}


def test_few_rows(spark, tmp_path):
    for n in (0, 1, 2, 9):
        check(spark, tmp_path / str(n), [row(i, "Text", "en") for i in range(n)])
    check(spark, tmp_path / "langs", [row(i, "Text", f"l{i:02}") for i in range(70)])


def test_values_cannot_run_into_each_other(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("-", "abc")], "a string, b string")
    assert rows.select(manifest.leaf_hash(F.col("a"), F.col("b"))).distinct().count() == 4
