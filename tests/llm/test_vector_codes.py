"""Vector codes against plain loops over small tables."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from tidewater.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, code int, same int"


def expected(rows, entries=256, rounds=4):
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    if not kept:
        return []
    width = len(kept[0][1]) // 4
    part = lambda v, p: v[p * width:(p + 1) * width]
    books = [[part(v, p) for _, v, _ in sorted(kept, key=lambda r: (r[0], r[1]))[:entries]] for p in range(4)]

    def assign(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(part(v, p), e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        chosen = [[assign(v, p)[1] for _, v, _ in kept] for p in range(4)]
        for p in range(4):
            for i in set(chosen[p]):
                own = [part(v, p) for (_, v, _), c in zip(kept, chosen[p]) if c == i]
                books[p][i] = [sum(x) // len(own) for x in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    coded = [(i, "".join(f"{assign(v, p)[1]:02x}" for p in range(4)), sum(assign(v, p)[0] for p in range(4)), label)
             for i, v, label in kept]
    return [(i, code, error, sum(e for _, _, e, other in coded if other == label), digest) for i, code, error, label in coded]


def compressed(spark, rows):
    table = spark.createDataFrame([(i, v, label, "v", 1, 2) for i, v, label in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in vector_codes.compress(table).collect())


def test_codes_equal_plain_loops(spark):
    rng = random.Random(8)
    vector = lambda n=8: np.array([rng.gauss(0, 0.1) for _ in range(n)], np.float32).tolist()
    rows = [(i, vector(), rng.choice([0, 1, None])) for i in rng.sample(range(2000), 420)]
    rows += [(3000 + i, rows[0][1], 5) for i in range(40)]
    rows += [(4000, None, 1), (4001, [], 1), (4002, [1.0] * 7 + [None], 1), (4003, [float("nan")] * 8, 1),
             (4004, [float("-inf")] * 8, None), rows[1], (4005, [0.0] * 8, 7)]
    assert compressed(spark, rows) == sorted(expected(rows))


def test_small_and_uneven_tables(spark):
    assert compressed(spark, []) == []
    assert compressed(spark, [(1, None, 1)]) == []
    few = [(2, [0.5] * 8, None), (1, [0.25] * 8, None), (3, [0.25] * 8, 1)]
    assert compressed(spark, few) == sorted(expected(few))
    uneven = compressed(spark, [(1, [0.5, 1.0, 0.25], 1), (2, [1e30] * 9, 1), (3, [0.5, 1.0, 0.25], 1)])
    # the fourth part of both is empty
    assert [r[1:3] for r in uneven] == [("00000000", 0), ("01010100", 0), ("00000000", 0)]


def test_cells_keep_the_nearest_entry():
    rng = np.random.default_rng(2)
    entries = rng.integers(-300, 300, (40, 5))
    points = np.concatenate([rng.integers(-400, 400, (500, 5)), entries])
    for side in (1, 32, 500):
        entry, distance = vector_codes.CellIndex(entries, side).nearest(points)
        brute = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert (entry == brute.argmin(axis=1)).all() and (distance == brute.min(axis=1)).all()


def test_decoding_gives_the_codebook_entries():
    books = np.arange(4 * 3 * 2).reshape(4, 3, 2)
    assert (vector_codes.decode(["00010200"], books) * 1024 == [[0, 1, 8, 9, 16, 17, 18, 19]]).all()
