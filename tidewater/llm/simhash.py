"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``radius`` bits agree on whole blocks of
bits: of ``radius + 2`` blocks at least two stay untouched. Every pair of
blocks therefore keys a forest of trees, and links lie within one tree. A tree
hangs children by their integer Hamming distance to the parent, and a search
follows only edges within the radius of its own distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import documents, map_batches, stored, utf8
from tidewater.llm.components import connected_components


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, lower-cased in A-Z; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle, len(words)) - 1:]
    first = np.concatenate([[0], ends])[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], seed) for s, e in zip(first.tolist(), (last - 1).tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, code``: each document's fingerprint as a signed 64-bit integer."""
    def run(batches):
        for b in batches:
            codes = np.array([fingerprint(t.as_py(), shingle) for t in b["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(codes)], names=["doc_id", "code"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), utf8().alias("text")), run,
                       "doc_id bigint, code bigint")


class BKTree:
    """Distinct codes with children keyed by their Hamming distance to the parent."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.children = codes, [{} for _ in codes]
        pending = [np.arange(len(codes))]
        while pending:
            group = pending.pop()
            if len(group) > 1:
                distance = np.bitwise_count(codes[group[1:]] ^ codes[group[0]])
                order = np.argsort(distance, kind="stable")
                edges, starts = np.unique(distance[order], return_index=True)
                for edge, below in zip(edges.tolist(), np.split(group[1:][order], starts[1:])):
                    self.children[group[0]][edge] = below[0]
                    pending.append(below)

    def search(self, queries: np.ndarray, radius: int):
        """Yield ``(node, positions of the queries within the radius of it)``."""
        pending = [(0, np.arange(len(queries)))]
        while pending:
            node, asked = pending.pop()
            distance = np.bitwise_count(queries[asked] ^ self.codes[node]).astype(np.int16)
            near = asked[distance <= radius]
            if len(near):
                yield node, near
            for edge, child in self.children[node].items():
                follow = asked[np.abs(distance - edge) <= radius]
                if len(follow):
                    pending.append((child, follow))


def _links(tree: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly what the pairs within the radius join, one for each code at most."""
    codes = np.concatenate([tree, queries])
    parent = np.arange(len(codes))

    def roots(nodes):
        up = parent[nodes]
        while (up != (above := parent[up])).any():
            up = above
        return up

    for node, near in BKTree(tree).search(queries, radius):
        found = roots(np.append(near + len(tree), node))
        parent[found] = parent[near + len(tree)] = found.min()
    top = roots(np.arange(len(codes)))
    moved = codes[top] != codes
    return codes[moved], codes[top][moved]


def _search_groups(radius: int, tree_size: int):
    """Build the tree of each (band, key, shard) group, whose rows arrive together, and ask it the group's codes."""
    def run(batches):
        group, tree, asked = None, [], []

        def answer(last: bool):
            codes = np.array(tree, np.int64).view(np.uint64)
            queries = np.array(asked, np.int64).view(np.uint64)
            asked.clear()
            if last:
                tree.clear()
            if not len(codes) or not len(queries):
                return [], []
            a, b = _links(codes, queries, radius)
            return a.view(np.int64).tolist(), b.view(np.int64).tolist()

        for batch in batches:
            a, b = [], []
            for band, key, shard, inside, code in zip(*(c.to_pylist() for c in batch.columns)):
                if (band, key, shard) != group or len(asked) >= tree_size and not inside:
                    new = answer((band, key, shard) != group)
                    a += new[0]
                    b += new[1]
                    group = band, key, shard
                if inside:
                    tree.append(code)
                asked.append(code)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
        a, b = answer(True)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def near_links(codes: DataFrame, radius: int, tree_size: int = 20_000) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``code``) at ``radius`` or fewer differing bits.

    The links join the same fingerprints as all such pairs do, without listing
    all pairs of a dense group. A key shared by more than ``tree_size`` codes
    is split into several trees, and all its codes ask each of them.
    """
    cuts = np.linspace(0, 64, radius + 3).round().astype(int)
    blocks = [sum(1 << bit for bit in range(s, e)) for s, e in zip(cuts[:-1], cuts[1:])]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]
    keys = codes.select("code", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m)) for m in masks]))
                        .alias("band", "key"))
    shared = keys.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    shards = F.ceil(F.col("n") / tree_size).cast("int")
    asked = (keys.join(shared, ["band", "key"])
             .select("band", "key", "code", F.pmod(F.xxhash64("code"), shards).alias("own"),
                     F.explode(F.sequence(F.lit(0), shards - 1)).alias("shard"))
             .select("band", "key", "shard", (F.col("own") == F.col("shard")).alias("inside"), "code")
             .repartition("band", "key", "shard")
             .sortWithinPartitions("band", "key", "shard", F.desc("inside"), "code"))
    return map_batches(asked, _search_groups(radius, tree_size), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``radius`` differing bits. Needs ``doc_id`` and ``text``; other columns are
    ignored. Null and wordless texts have fingerprint zero and link like any
    other; null ids never name a component of other documents. An empty table
    gives no rows.
    """
    coded = stored(fingerprints(docs, shingle), "simhash_codes")
    codes = stored(coded.groupBy("code").agg(F.min("doc_id").alias("least")), "simhash_distinct")
    roots = connected_components(near_links(codes, radius))
    labelled = codes.join(roots, codes["code"] == roots["node"], "left").select(
        "code", "least", F.coalesce("root", "code").alias("root"))
    named = labelled.join(labelled.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return coded.join(named.select("code", "component_id"), "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate component."""
    return near_duplicates(documents(spark, base_dir))
