"""Short codes for vectors: each of four parts becomes the number of its nearest codebook entry.

Components are whole numbers (floor of 1024 times their value), so codebooks,
codes and errors are exact and do not depend on how rows are spread. To find
the nearest entry, a part looks up its grid cell. The first part in a cell
finds the entries that can be nearest to any point of the cell's box: those
whose least distance to the box does not exceed the smallest of all greatest
distances. The cell remembers them, and parts are compared with these alone.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import map_batches, stored
from tidewater.session import configure
from tidewater.sources.tables import read_table

PARTS = 4
SCALE = 1024
# Larger components count as this much, which keeps squared distances within 64 bits.
LIMIT = 1 << 25
# How many cells a task remembers for each part position.
REMEMBERED = 50_000


def usable(vector: str) -> Column:
    """Whether a vector is there, is not empty and holds finite numbers only."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                      F.lit(False))


def whole_parts(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as whole numbers of shape (rows, parts, width); each is cut in four, and short parts end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = np.clip(np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE), -LIMIT, LIMIT)
    cut = np.repeat(-(-sizes // PARTS), sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), PARTS, width), np.int64)
    out[row, at // np.maximum(cut, 1), at % np.maximum(cut, 1)] = flat
    return out


class CellIndex:
    """Nearest entries of one codebook, by grid cells of side ``side`` that remember their possible answers."""

    def __init__(self, entries: np.ndarray, side: int):
        self.entries, self.side = entries, side
        self.cells: dict[bytes, np.ndarray] = {}

    def _possible(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell, the entries not dominated across its box."""
        low = cells[:, None, :] * self.side
        below, above = low - self.entries, self.entries - (low + self.side - 1)
        least = np.maximum(np.maximum(below, above), 0)
        greatest = np.maximum(-below, -above)
        least, greatest = np.einsum("ced,ced->ce", least, least), np.einsum("ced,ced->ce", greatest, greatest)
        kept = least <= greatest.min(axis=1, keepdims=True)
        return np.split(np.nonzero(kept)[1], np.cumsum(kept.sum(axis=1))[:-1])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry (the first of equally near ones) and its squared distance."""
        corners = points // self.side
        keys = [c.tobytes() for c in corners]
        if len(self.cells) > REMEMBERED:
            self.cells.clear()
        new = list({k: i for i, k in enumerate(keys) if k not in self.cells}.values())
        step = max(1, (1 << 16) // self.entries.size)
        for s in range(0, len(new), step):
            some = new[s:s + step]
            self.cells.update(zip([keys[i] for i in some], self._possible(corners[some])))
        possible = [self.cells[k] for k in keys]
        sizes = np.array([len(p) for p in possible])
        starts = np.cumsum(sizes) - sizes
        entry = np.concatenate(possible)
        apart = self.entries[entry] - np.repeat(points, sizes, axis=0)
        distance = np.einsum("pd,pd->p", apart, apart)
        best = np.minimum.reduceat(distance, starts)
        hits = np.flatnonzero(distance == np.repeat(best, sizes))
        return entry[hits[np.searchsorted(hits, starts)]], best


def _indexes(codebooks: np.ndarray, side: int) -> list[CellIndex]:
    return [CellIndex(entries, side) for entries in codebooks]


def _slices(batches, rows: int = 2000):
    return (b.slice(at, rows) for b in batches for at in range(0, b.num_rows, rows))


def _improved(vectors: DataFrame, codebooks: np.ndarray, side: int) -> np.ndarray:
    """Replace every entry by the floored mean of the parts nearest to it; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches):
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        indexes = _indexes(codebooks, side)
        for batch in _slices(batches):
            points = whole_parts(batch["vector"], width)
            for p, index in enumerate(indexes):
                entry, _ = index.nearest(points[:, p])
                np.add.at(sums[p], entry, points[:, p])
                counts[p] += np.bincount(entry, minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                                         names=["part", "entry", "n", "sums"])

    used = map_batches(vectors.select("vector"), add_up, "part bigint, entry bigint, n bigint, sums array<bigint>")
    totals = used.select("part", "entry", "n", F.posexplode("sums").alias("at", "x")).groupBy("part", "entry", "at").agg(
        F.sum("x").alias("x"), F.sum("n").alias("n"))
    # one row for each number in the codebooks at most, however many vectors there are
    means = totals.select("part", "entry", "at", F.expr("(x - pmod(x, n)) div n").alias("mean")).toArrow()
    out = codebooks.copy()
    part, entry, at, mean = (c.to_numpy() for c in means.columns)
    out[part, entry, at] = mean
    return out


def learn_codebooks(vectors: DataFrame, entries: int = 256, rounds: int = 4, side: int = 32) -> np.ndarray:
    """Codebooks of shape (parts, entries, width), from ``vectors`` (``vec_id, vector``).

    They start as the vectors with the smallest ids (null last, ties by
    components) and improve ``rounds`` times over all vectors.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // PARTS)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        return np.zeros((PARTS, 0, 0), np.int64)
    codebooks = np.ascontiguousarray(whole_parts(first["vector"].combine_chunks(), width).transpose(1, 0, 2))
    for _ in range(rounds):
        codebooks = _improved(vectors, codebooks, side)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, side: int = 32) -> DataFrame:
    """``vec_id, label, code, error``: the entries' numbers in hexadecimal digits and the summed squared distance."""
    def run(batches):
        indexes = _indexes(codebooks, side)
        for batch in _slices(batches):
            points = whole_parts(batch["vector"], codebooks.shape[2])
            entry, error = zip(*[index.nearest(points[:, p]) for p, index in enumerate(indexes)])
            digits = 2 * len(entry)
            codes = np.stack(entry, axis=1).astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([codes[i:i + digits] for i in range(0, len(codes), digits)], pa.string()),
                 pa.array(np.sum(error, axis=0))], names=["vec_id", "label", "code", "error"])

    return map_batches(vectors, run, "vec_id bigint, label string, code string, error bigint")


def decode(codes: list[str], codebooks: np.ndarray) -> np.ndarray:
    """The vectors that ``codes`` stand for."""
    entry = np.frombuffer(bytes.fromhex("".join(codes)), np.uint8).reshape(-1, PARTS)
    return np.concatenate([codebooks[p][entry[:, p]] for p in range(PARTS)], axis=1) / SCALE


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """One row per usable vector: ``vec_id, code, error, label_error, codebooks_sha256``.

    Needs ``vec_id``, ``label`` and ``vector``; other columns are ignored.
    Vectors that are null, empty or hold null or non-finite components are
    left out. Vectors may differ in length: each is cut in four, and short
    parts count as if they ended in zeros. Repeated rows count each time. A
    ``label_error`` beyond 64 bits is null. An empty table gives no rows.
    """
    vectors = embeddings.where(usable(vector)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"))
    codebooks = learn_codebooks(vectors)
    codes = stored(encode(vectors, codebooks), "vector_codes")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes and errors of all embeddings."""
    return compress(read_table(configure(spark), base_dir, "embeddings"))
