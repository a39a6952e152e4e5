"""Document fingerprints against sets of paragraphs, and the order of documents against a sorted list."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import fingerprints

SCHEMA = "doc_id bigint, text string, part int, key string, next_text string, guest int"


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: short sentences in lines, with copies, repeats and edge cases."""
    rng = random.Random(4)
    sentence = lambda: " ".join(rng.choice(["ab", "cé", "d", "ef"]) for _ in range(rng.randrange(1, 9))) + rng.choice(". !\n")
    out = {i * 7 - 50: "".join(sentence() for _ in range(rng.randrange(60))) for i in range(80)}
    return out | {1001: None, 1002: "", 1003: "\n\n", 1004: "a", 1005: out[-50], 1006: "Same.\n" * 3000,
                  1007: "".join(sentence() for _ in range(4000))}


def brute_likeness(a, b):
    a, b = (Counter(fingerprints._PARAGRAPH.findall(t)) for t in (a, b))
    return (a & b).total() / (a | b).total() if a or b else 1.0


def test_likeness_and_order(spark, texts, tmp_path):
    rows = [(i, t, 1, "k", "n", 2) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in fingerprints.version_fingerprints(spark, str(tmp_path)).collect()}
    ids = sorted(texts, reverse=True)
    assert sorted(found, reverse=True) == ids
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        text, following, row = texts[i] or "", texts[after] or "", found[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(brute_likeness(text, edited))
        assert row.near_next == pytest.approx(brute_likeness(text, following))
    assert found[-50].fingerprint == found[1005].fingerprint and found[1001].fingerprint == found[1002].fingerprint
    assert len({r.fingerprint for r in found.values()}) >= len(found) - 5


def test_next_row_over_many_ranges(spark):
    rng = random.Random(6)
    ids = [*rng.sample(range(-10**12, 10**12), 300), 2**62, 2**62 + 1, 5, 5, 5, None, None]
    rows = [(i, f"{n % 40}", 1, "k", "n", 2) for n, i in enumerate(ids)]
    place = lambda r: (-r[0] if r[0] is not None else 2**63, r[1])
    inorder = sorted([(i, t) for i, t, *_ in rows], key=place)
    expected = sorted([(i, t, n[1]) for (i, t), n in zip(inorder, inorder[1:] + inorder[:1])], key=str)
    for size in (20, 1 << 20):
        found = fingerprints.with_next(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", "after", size)
        assert sorted([tuple(r) for r in found.collect()], key=str) == expected
    for few in (rows[:1], []):
        found = fingerprints.with_next(spark.createDataFrame(few, SCHEMA), "doc_id", "text", "after").collect()
        assert [tuple(r) for r in found] == [(i, t, t) for i, t, *_ in few]


def test_stored_fingerprints_give_back_the_difference():
    base = [f"Line {i}\n" for i in range(500)]
    old, new = (np.array(fingerprints.paragraph_digests("".join(t)), np.uint64) for t in (base, base[3:] + ["New\n", "New\n"]))
    stored = fingerprints.from_text(fingerprints.as_text(fingerprints.sketch([old, new])))
    row, digest, sign, complete = fingerprints.peel(fingerprints.subtract(stored[:1], stored[1:]))
    assert complete.all() and set(digest[sign > 0]) == set(old) - set(new) and set(digest[sign < 0]) == set(new) - set(old)
    assert not fingerprints.peel(fingerprints.sketch([old]))[3].any()
    (removed, added), = fingerprints.differences([old], [new[:0]])
    assert set(removed) == set(old) and not len(added)
