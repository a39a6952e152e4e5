"""Merkle manifest of a table: one root hash, and for each row the proof that it belongs to it.

Rows are the leaves of one tree per group (for documents: per language), and
the groups' roots are the leaves of a last tree. Every node is the hash of at
most eight children. The levels are stored as rows that name their parent, so
a recursive query can take a leaf from its place up to the root: at each node
it puts the climbing hash among its siblings and hashes them again. Leaves
under one lowest node share the rest of their way and climb in one row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import documents, stored
from tidewater.operators.scan import Agg, keyed_scan

FANOUT = 8
DIGEST = 64  # characters of a hash in hexadecimal digits
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The tree over the groups' roots; groups are numbered from 0.
TOP_TREE = -1

_CLIMB = """
WITH RECURSIVE climb (tree, run, parent, place, folded, path, subroot) AS (
    SELECT tree, run, parent, place, folded, path, CAST(NULL AS string) FROM {runs}
    UNION ALL
    SELECT c.tree, c.run, n.parent, n.place,
           transform(c.folded, f -> unhex(sha2(concat(left(n.children, c.place), lower(hex(f)),
                                                      substr(n.children, c.place + {after})), 256))),
           concat(c.path, unhex(concat(left(n.children, c.place), substr(n.children, c.place + {after})))),
           coalesce(c.subroot, CASE WHEN n.node.tree = {top} THEN substr(n.children, c.place + 1, {digest}) END)
    FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT tree, run, folded, path, subroot FROM climb WHERE parent IS NULL
"""


@dataclass(frozen=True)
class Manifest:
    """``root`` of the whole table (null for an empty one), its lowest nodes with their leaves, and the nodes above."""

    root: str | None
    runs: DataFrame
    nodes: DataFrame


def leaf_hash(*values: Column) -> Column:
    """Hash of a row's values: each is ``-`` if null, else its length in UTF-8 bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _numbered(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """``leaves`` with their ``tree``, its ``size`` and their ``place`` in it; the number of trees and the largest size.

    ``leaves`` hold the ordered range ``part`` they lie in, so that neither a
    large group nor the order of all groups needs a task of its own.
    """
    groups = leaves.groupBy("group").agg(F.count("*").alias("size"), F.min("part").alias("part"))
    groups = stored(keyed_scan(groups, [], ["group"], [Agg("tree", "count", F.lit(1), inclusive=False)], chunk=["part"]),
                    "manifest_groups")
    trees, largest = groups.agg(F.count("*"), F.max("size")).first()
    placed = keyed_scan(leaves, ["group"], ["key", "leaf"], [Agg("at", "count", F.lit(1), inclusive=False)], chunk=["part"])
    return placed.join(groups, "group"), trees, largest or 0


def _link(tree: Column, height: Column, at: Column, size: Column, trees: int) -> tuple[Column, Column]:
    """The parent of node ``at`` of ``size`` ones in its level, and the characters before it among its parent's children."""
    def node(t, h, i):
        return F.struct(t.cast("long").alias("tree"), h.cast("int").alias("height"), i.cast("long").alias("at"))

    top = (tree != TOP_TREE) & F.lit(trees > 1)
    parent = F.when(size > 1, node(tree, height + 1, F.floor(at / FANOUT))) \
        .when(top, node(F.lit(TOP_TREE), F.lit(1), F.floor(tree / FANOUT)))
    place = F.when(size > 1, at % FANOUT).when(top, tree % FANOUT)
    return parent.alias("parent"), (place * DIGEST).cast("int").alias("place")


def _levels(level: DataFrame, size: int, height: int, trees: int) -> list[DataFrame]:
    """The stored levels above ``level`` (``tree, at, size, hash``), whose largest tree has ``size`` nodes there."""
    out = []
    while size > 1:
        size, height = -(-size // FANOUT), height + 1
        up = level.where("size > 1").groupBy("tree", F.floor(F.col("at") / FANOUT).alias("up")).agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda c: c["hash"]), "")
            .alias("children"), F.ceil(F.max("size") / FANOUT).alias("size"))
        level = stored(up.select(
            F.struct("tree", F.lit(height).alias("height"), F.col("up").alias("at")).alias("node"), "tree",
            F.col("up").alias("at"), "size", "children", F.sha2("children", 256).alias("hash"),
            *_link(F.col("tree"), F.lit(height), F.col("up"), F.col("size"), trees)), "manifest_level")
        out.append(level)
    return out


def build_manifest(docs: DataFrame, leaf: Column, group: str = "lang", order: str = "doc_id",
                   received: Column | None = None) -> Manifest:
    """Build and store the trees over ``docs``, whose rows have the hash ``leaf``.

    Leaves stand in ``order`` (null first, ties by hash) within their
    ``group``, groups in the order of their text (null first). ``received`` is
    the hash that a check of each row starts from, e.g. that of a copy; by
    default the leaf itself.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"), F.col(order).alias("key"),
        leaf.alias("leaf"), (leaf if received is None else received).alias("received"))
    ranges = leaves.repartitionByRange("group", "key").withColumn("part", F.spark_partition_id())
    placed, trees, largest = _numbered(stored(ranges, "manifest_leaves"))

    members = F.array_sort(F.collect_list(F.struct("at", "key", "leaf", "received")))
    runs = placed.groupBy("tree", F.floor(F.col("at") / FANOUT).alias("run")).agg(
        members.alias("leaves"), F.max("size").alias("leaf_count"))
    children = F.array_join("leaves.leaf", "")
    size = F.ceil(F.col("leaf_count") / FANOUT)
    runs = stored(runs.select(
        "tree", "run", "leaves", "leaf_count", size.alias("size"),
        F.when(F.col("leaf_count") > 1, F.sha2(children, 256)).otherwise(children).alias("hash"),
        *_link(F.col("tree"), F.lit(1), F.col("run"), size, trees)), "manifest_runs")

    lowest = runs.select("tree", F.col("run").alias("at"), "size", "hash")
    above = _levels(lowest, -(-largest // FANOUT), 1, trees)
    subroots = reduce(DataFrame.unionByName, [d.select("tree", "at", "size", "hash") for d in above], lowest) \
        .where("size = 1")
    top = _levels(subroots.select(F.lit(TOP_TREE).cast("long").alias("tree"), F.col("tree").alias("at"),
                                  F.lit(trees).cast("long").alias("size"), "hash"), trees, 0, trees)
    root = (top[-1] if top else subroots).select("hash").first()
    columns = ["node", "parent", "place", "children"]
    nodes = reduce(DataFrame.unionByName, [d.select(*columns) for d in above + top]) if above + top else None
    return Manifest(root and root[0], runs, nodes)


def check_rows(manifest: Manifest) -> DataFrame:
    """Climb from every leaf to the root: ``key, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``folded_root`` is the root that follows from the received hash and the
    leaf's siblings; ``verified`` tells whether it is the manifest's.
    ``proof_sha256`` is the hash of all siblings from the leaf up.
    """
    spark = manifest.runs.sparkSession
    child = F.array_join("leaves.leaf", "")

    def among(run_hash, i):
        return F.concat(child.substr(F.lit(1), i * DIGEST), run_hash, child.substr((i + 1) * DIGEST + 1, F.lit(FANOUT * DIGEST)))

    folded = F.transform("leaves", lambda m, i: F.unhex(
        F.when(F.col("leaf_count") > 1, F.sha2(among(m["received"], i), 256)).otherwise(m["received"])))
    start = manifest.runs.select("tree", "run", "parent", "place", folded.alias("folded"), F.lit(b"").alias("path"))
    if manifest.nodes is None:
        climbed = start.select("tree", "run", "folded", "path", F.lit(None).cast("string").alias("subroot"))
    else:
        # every row climbs, so the number of rows of a recursive query has no limit here
        spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
        climbed = spark.sql(_CLIMB, runs=start, nodes=manifest.nodes, after=DIGEST + 1, top=TOP_TREE, digest=DIGEST)
    rows = climbed.join(manifest.runs.select("tree", "run", "leaves"), ["tree", "run"]).select(
        "folded", "path", "subroot", child.alias("children"), F.posexplode("leaves").alias("i", "member"))
    siblings = F.concat(F.expr(f"left(children, i * {DIGEST})"), F.expr(f"substr(children, (i + 1) * {DIGEST} + 1)"))
    root = F.lit(manifest.root).cast("string")
    checked = rows.select(
        F.col("member.key").alias("key"), F.col("member.leaf").alias("leaf"), F.coalesce("subroot", root).alias("subroot"),
        root.alias("root"), F.sha2(F.concat(siblings, F.lower(F.hex("path"))), 256).alias("proof_sha256"),
        F.lower(F.hex(F.get("folded", F.col("i")))).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of the documents table, checked against a copy in which a third of the texts lost their capitals.

    The copy's rows whose id has a checksum divisible by three have A-Z in
    lower case; those that held such a letter must fail the check.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    docs = documents(spark, base_dir)
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    text = F.when(changed, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    manifest = build_manifest(docs, leaf_hash(*[F.col(c) for c in FIELDS]),
                              received=leaf_hash(*[text if c == "text" else F.col(c) for c in FIELDS]))
    return check_rows(manifest).withColumnRenamed("key", "doc_id")
