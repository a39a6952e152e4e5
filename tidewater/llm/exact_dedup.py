"""Exact de-duplication through an extendible-hash index on shared files.

Texts are equal when identical after deleting white space. The index holds one
entry per distinct text and input batch, so a text with very many copies stays
small. A directory of hash prefixes decides which task owns which key range:
while a bucket is overfull the directory doubles and the bucket splits. Owner
tasks read their ranges in key order, chain entries whose keys collide and
compare their bytes.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import documents, map_batches, map_rows, partition_id, stored

# White space that does not count when texts are compared.
IGNORED = b" \t\n\x0b\x0c\r"

_ENTRY = pa.schema([("entry", pa.int64()), ("key", pa.int64()), ("text_sha256", pa.string()), ("text", pa.binary()),
                    ("bytes", pa.int64()), ("members", pa.list_(pa.int64())), ("points", pa.int64())])
_ENTRY_DDL = ("entry bigint, key bigint, text_sha256 string, text binary, bytes bigint, members array<bigint>, "
              "points bigint")


def _rank(points: int, doc_id: int | None) -> tuple:
    """Sorts first what stays: most code points, then the smallest id, a null id last."""
    return -points, doc_id is None, doc_id or 0


def entries_of(docs: DataFrame) -> DataFrame:
    """One row per distinct normalised text of each batch, its members with the one that stays first."""
    def collect(batches):
        number = partition_id() << 33
        for batch in batches:
            texts: dict[bytes, list] = {}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                texts.setdefault(text.encode().translate(None, IGNORED), []).append((_rank(len(text), doc_id), doc_id))
            columns = [[] for _ in _ENTRY]
            for text, members in texts.items():
                members.sort(key=lambda m: m[0])
                digest = hashlib.sha256(text)
                row = (number, int.from_bytes(digest.digest()[:8], "big", signed=True), digest.hexdigest(), text,
                       len(text), [doc_id for _, doc_id in members], -members[0][0][0])
                for column, value in zip(columns, row):
                    column.append(value)
                number += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ENTRY)], schema=_ENTRY)

    return map_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), collect, _ENTRY_DDL)


class Directory:
    """Pointers from the leading ``depth`` bits of a key to its bucket."""

    def __init__(self, depth: int = 0):
        self.depth, self.pointers = depth, np.arange(1 << depth)

    def bucket(self, key: str | Column) -> Column:
        """The bucket that owns ``key``."""
        prefix = F.shiftrightunsigned(key, 64 - self.depth) if self.depth else F.lit(0)
        return F.element_at(F.lit([int(p) for p in self.pointers]), prefix.cast("int") + 1)

    def split(self, overfull: list[int]) -> None:
        """Give each overfull bucket a sibling for keys whose next bit is set, doubling if none is left to use."""
        if any((self.pointers == b).sum() == 1 for b in overfull):
            self.depth, self.pointers = self.depth + 1, np.repeat(self.pointers, 2)
        for b in overfull:
            slots = np.flatnonzero(self.pointers == b)
            self.pointers[slots[len(slots) // 2:]] = self.pointers.max() + 1


def build_directory(keys: DataFrame, capacity: int) -> Directory:
    """A directory under which no bucket holds more than ``capacity`` bytes of distinct keys.

    A bucket of one key cannot be split and may exceed it. The directory's
    size follows the stored bytes divided by ``capacity``.
    """
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    directory = Directory(max(0, math.ceil(math.log2(max(1, total / capacity)))))
    while directory.depth < 24:
        sizes = keys.groupBy(directory.bucket("key").alias("b")).agg(F.sum("bytes").alias("s"), F.count("*").alias("n"))
        overfull = [r["b"] for r in sizes.where((F.col("s") > 2 * capacity) & (F.col("n") > 1)).collect()]
        if not overfull:
            break
        directory.split(overfull)
    return directory


def _chain(rows):
    """Compare the entries of each key, which arrive together, and name the entry that stays for each."""
    def classes(chain):
        for _, size, _, keeper, entries in chain:
            for entry in entries:
                yield entry, keeper[0], keeper[1], size

    current, chain = None, []
    for key, entry, text, size, points, first in rows:
        if key != current:
            yield from classes(chain)
            current, chain = key, []
        rank = _rank(points, first)
        for link in chain:
            if link[0] == text:
                link[1] += size
                link[4].append(entry)
                if rank < link[2]:
                    link[2:4] = rank, (entry, first)
                break
        else:
            chain.append([text, size, rank, (entry, first), [entry]])
    yield from classes(chain)


def find_copies(docs: DataFrame, capacity: int = 32 << 20) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null text is
    empty, and empty texts are copies of each other. Of each group the row with
    the most code points stays, then the smallest ``doc_id``; of rows that
    repeat an id, one. An empty table gives no rows.
    """
    index = stored(entries_of(docs), "exact_dedup_index")
    keys = index.groupBy("key").agg(F.count("*").alias("entries"), F.max("bytes").alias("bytes"))
    shared = stored(keys.where("entries > 1"), "exact_dedup_keys")  # other texts have no copy in another batch
    directory = build_directory(shared, capacity)
    owned = (index.join(shared.select("key"), "key")
             .select("key", "entry", "text", F.size("members").cast("bigint").alias("size"), "points",
                     F.element_at("members", 1).alias("first"), directory.bucket("key").alias("bucket"))
             .repartition(int(directory.pointers.max()) + 1, "bucket").sortWithinPartitions("key").drop("bucket"))
    merged = map_rows(owned, _chain, "entry bigint, keep_entry bigint, keep_id bigint, group_size bigint")
    return (index.select("entry", "members", "text_sha256").join(merged, "entry", "left")
            .select("*", F.posexplode("members").alias("nth", "doc_id"))
            .select("doc_id",
                    F.when(F.col("keep_entry").isNull(), F.element_at("members", 1)).otherwise(F.col("keep_id"))
                     .alias("keep_id"),
                    F.coalesce("group_size", F.size("members").cast("bigint")).alias("group_size"),
                    ((F.col("nth") == 0) & (F.coalesce("keep_entry", "entry") == F.col("entry"))).alias("kept"),
                    "text_sha256"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return find_copies(documents(spark, base_dir))
