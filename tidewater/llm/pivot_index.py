"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots.
Each pivot keeps a file of the ranks that the vectors give it, where it is
among their nearest. A query adds up rank differences (the footrule
distance) over the files of its own nearest pivots. The vectors are ranked
again by the exact measure, share by share from the least distance, until a
share holds none of the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.llm.common import map_batches, stored
from tidewater.session import configure
from tidewater.sources.tables import read_table


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``id, vector, norm`` of the vectors that take part: finite and not zero, of any length.

    Nulls anywhere, in the id, the vector or its components, leave a row out.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return (vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
            .withColumn("norm", F.sqrt(square)).where("id is not null and norm > 0 and norm < double('infinity')"))


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors no longer than one, with a dimension more that makes all equally long: the largest product is the nearest."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, 1 - (vectors * vectors).sum(axis=1)))])


class Pivots:
    """Up to ``count`` directions from the middle of a sample to those of its vectors that lie farthest apart.

    Seen from the middle, vectors in a narrow cone differ as much as others,
    and a crowd of near-equal vectors does not supply most of the pivots.
    """

    def __init__(self, sample: np.ndarray, count: int):
        self.middle = sample.mean(axis=0)
        around = np.unique(sample, axis=0) - self.middle
        gap, chosen = (around * around).sum(axis=1), []
        while len(chosen) < min(count, len(around)):
            chosen.append(int(np.argmax(gap)))
            apart = ((around - around[chosen[-1]]) ** 2).sum(axis=1)
            gap = np.minimum(gap, apart) if len(chosen) > 1 else apart
            gap[chosen] = -1
        lengths = np.linalg.norm(around[chosen], axis=1, keepdims=True)
        self.directions = around[chosen] / np.where(lengths > 0, lengths, 1)

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """For each vector its ``count`` nearest pivots, nearest first."""
        return np.argsort(-((vectors - self.middle) @ self.directions.T), axis=1, kind="stable")[:, :count]


class PivotIndex:
    """Files of ranks over the vectors of one block, sorted by id.

    Equal vectors are indexed once, so that thousands of copies neither crowd
    out other candidates nor cost more than one.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: Pivots, longest: float, posted: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order] + 0.0)
        raw = vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
        _, first, copy_of = np.unique(raw, return_index=True, return_inverse=True)
        self.vectors = vectors[first]
        grouped = np.argsort(copy_of, kind="stable")
        self.copies = np.split(ids[grouped], np.cumsum(np.bincount(copy_of, minlength=len(first)))[:-1])
        self.posted, self.pivots = min(posted, len(pivots.directions)), pivots
        near = pivots.nearest(lifted(self.vectors / longest), posted)
        # A vector that does not rank the pivot has a rank too far from any other to count as shared.
        self.files = np.full((len(pivots.directions), len(near)), 2 * self.posted - 1, np.min_scalar_type(-2 * self.posted))
        self.files[near, np.arange(len(near))[:, None]] = np.arange(self.posted)
        self.rounding = 4 * np.finfo(float).eps * self.vectors.shape[1] * longest

    def search(self, query_id: int, query: np.ndarray, k: int, depth: int) -> list[tuple[int, float]]:
        """The ``k`` best ``(id, inner product)`` found.

        ``depth`` vectors at the least footrule distance, and all that tie with
        the last, are ranked first. As many follow as long as the last ones
        held one of the best.
        """
        distance = np.zeros(len(self.vectors), np.uint8)
        if len(distance) > depth:
            near = self.pivots.nearest(np.append(query / np.linalg.norm(query), 0.0)[None], self.posted)[0]
            apart = np.abs(self.files[near] - np.arange(self.posted, dtype=self.files.dtype)[:, None])
            # A pivot that is not shared costs ``posted``.
            distance = np.minimum(apart, self.posted, out=apart).sum(axis=0, dtype=np.min_scalar_type(self.posted ** 2))
        order = np.argsort(distance, kind="stable")
        distance = distance[order]
        candidates, scores, end, least = order[:0], np.empty(0), 0, -np.inf
        slack = self.rounding * np.linalg.norm(query)
        while end < len(order):
            start, end = end, int(np.searchsorted(distance, distance[min(end + depth, len(order)) - 1], "right"))
            more = self.vectors[order[start:end]] @ query
            if not (more >= least).any():
                break
            candidates, scores = np.append(candidates, order[start:end]), np.append(scores, more)
            if len(scores) > k + 1:
                least = np.partition(scores, -(k + 1))[-(k + 1)] - slack
                candidates, scores = candidates[scores >= least], scores[scores >= least]
        # Summed in one fixed order, equal vectors score the same in every block.
        scores = (self.vectors[candidates] * query).sum(axis=1)
        found = [(-score, i) for c, score in zip(candidates.tolist(), scores.tolist())
                 for i in self.copies[c][:k + 1].tolist() if i != query_id]
        return [(i, -score) for score, i in sorted(found)[:k]]


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, n_pivots: int = 128, posted: int = 64,
            share: float = 0.25, least: int = 1000, block_rows: int = 16_000) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product found: ``query_id, rank, vec_id, score``.

    Both tables hold ``id``, ``vector`` and ``norm`` (see :func:`usable_vectors`);
    a query never finds its own id. Vectors of each length are searched by
    themselves. Every vector is indexed, in blocks of about ``block_rows``, and
    every query asks every block of its length. Up to ``n_pivots`` vectors are
    the pivots, taken from a sample of about eight times as many by a hash of
    id and vector. ``share`` of a block, ``least`` at
    least, is ranked by the exact measure, and further shares while they hold
    one of the best. Ties go to the smaller id. Without vectors or queries
    there are no rows.
    """
    length = F.size("vector").alias("length")
    sizes = vectors.groupBy(length).agg(F.max("norm").alias("longest"), F.count("*").alias("rows")).orderBy("length").collect()
    if not sizes:
        return vectors.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"),
                              F.col("norm").alias("score"))
    # Blocks are numbered through all lengths.
    layout, blocks = [], 0
    for r in sizes:
        layout.append((r["length"], r["rows"], blocks, blocks := blocks + -(-r["rows"] // block_rows)))
    layout = F.broadcast(vectors.sparkSession.createDataFrame(layout, "length int, rows bigint, first int, end int"))
    longest = {r["length"]: r["longest"] for r in sizes}
    samples: dict[int, list] = {n: [] for n in longest}
    chosen = F.pmod(F.xxhash64("id", "vector"), F.col("rows")) < 8 * n_pivots
    for r in vectors.select("*", length).join(layout, "length").where(chosen).select("length", "vector").distinct().collect():
        samples[r["length"]].append(r["vector"])
    pivots = {n: Pivots(lifted(np.array(v or [[0.0] * n]) / longest[n]), n_pivots) for n, v in samples.items()}

    def run(batches):
        block, index, held = None, None, []
        for batch in batches:
            out = []
            for own, asks, i, vector in zip(*(batch[c].to_pylist() for c in ("block", "asks", "id", "vector"))):
                if own != block:
                    block, index, held = own, None, []
                if not asks:
                    held.append((i, vector))
                    continue
                if index is None and held:
                    ids, rows = zip(*held)
                    index = PivotIndex(np.array(ids), np.array(rows), pivots[len(vector)], longest[len(vector)], posted)
                    held = []
                if index:
                    depth = max(least, int(share * len(index.vectors)))
                    out += [(i, *found) for found in index.search(i, np.array(vector), k, depth)]
            columns = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                             names=["query_id", "vec_id", "score"])

    block = F.col("first") + F.pmod(F.xxhash64("id"), F.col("end") - F.col("first")).cast("int")
    indexed = vectors.select("*", length).join(layout, "length").select(block.alias("block"), F.lit(False).alias("asks"),
                                                                        "id", "vector")
    asking = queries.select("*", length).join(layout, "length").select(
        F.explode(F.sequence("first", F.col("end") - 1)).alias("block"), F.lit(True).alias("asks"), "id", "vector")
    found = map_batches(indexed.union(asking).repartition(blocks, "block").sortWithinPartitions("block", "asks", "id"), run,
                        "query_id bigint, vec_id bigint, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth embedding, by inner product."""
    configure(spark)
    vectors = stored(usable_vectors(read_table(spark, base_dir, "embeddings")), "pivot_index_vectors")
    return nearest(vectors.where("id % 20 = 0"), vectors)
