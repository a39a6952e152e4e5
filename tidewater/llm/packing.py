"""Packing documents into fixed-length training sequences with little padding.

Shortest-pack-first over the length histogram: lengths are placed longest
first, always into the packs that are shortest so far. The histogram has one
entry per length, so the plan's size depends on the sequence length and not on
the corpus. The plan is a list of patterns with counts; each document piece
finds its place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.llm.common import documents, map_batches, partition_id, stored
from tidewater.llm.tokens import tokenizer_path, worker_encoder

_PIECE = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
          "doc_tokens": pa.int64(), "chunk": pa.int32(), "nth": pa.int64()}
_PIECE_DDL = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, chunk int, nth bigint"


def plan_packs(histogram: dict[int, int], max_length: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns ``(packs, [(length, copies), ...])`` that place every length of ``histogram`` once.

    No pattern exceeds ``max_length``.
    """
    open_packs: dict[int, list] = defaultdict(list)  # filled tokens -> [packs, pattern as a linked list]
    fills: list[int] = []

    def put(fill: int, packs: int, pattern) -> None:
        if not open_packs[fill]:
            heapq.heappush(fills, fill)
        open_packs[fill].append((packs, pattern))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and fills and fills[0] + length <= max_length:
            fill = fills[0]
            packs, pattern = open_packs[fill].pop()
            if not open_packs[fill]:
                heapq.heappop(fills)
            used = min(packs, left)
            # While every pack of this pattern stays the shortest, it takes one copy after another.
            room = ((fills[0] if fills else max_length) - fill) // length
            copies = max(1, min(left // used, room, (max_length - fill) // length))
            if packs > used:
                put(fill, packs - used, pattern)
            put(fill + copies * length, used, (length, copies, pattern))
            left -= used * copies
        each = max_length // length
        if left >= each:
            put(each * length, left // each, (length, each, None))
        if left % each:
            put(left % each * length, 1, (length, left % each, None))
    out = []
    for fill in sorted(open_packs, reverse=True):
        for packs, pattern in open_packs[fill]:
            parts = []
            while pattern:
                length, copies, pattern = pattern
                parts.append((length, copies))
            out.append((packs, parts[::-1]))
    return out


def _slots(plan) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, copies per pack, offset of the first copy)."""
    slots, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for packs, parts in plan:
        offset = 0
        for length, copies in parts:
            slots[length].append((ranks[length], sequence, copies, offset))
            ranks[length] += packs * copies
            offset += length * copies
        sequence += packs
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def pieces_of(docs: DataFrame, tokenizer: str, max_length: int, end_id: int = 1) -> DataFrame:
    """Encode whole texts, add ``end_id`` and cut each document every ``max_length`` ids.

    Needs ``doc_id`` and ``text``; a null text is empty and gives one piece with
    ``end_id`` alone. ``nth`` numbers the pieces of one length within a task's
    ``chunk``.
    """
    def cut(batches):
        encoder, chunk = worker_encoder(tokenizer), partition_id()
        seen: dict[int, int] = defaultdict(int)
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = memoryview(encoder.encode(text.as_py()) + end)
                total = len(ids) // 4
                for start in range(0, total, max_length):
                    length = min(max_length, total - start)
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total,
                                 chunk, seen[length]))
                    seen[length] += 1
            columns = zip(*rows) if rows else [[] for _ in _PIECE]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECE.values())],
                                             names=list(_PIECE))

    return map_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), cut, _PIECE_DDL)


def pack_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Give each stored piece (``length``, ``chunk``, ``nth``) its ``sequence_id`` and ``offset``.

    ``padded_length`` is the sequence's length after padding: ``max_length``,
    unless its ids fill a power of two exactly.
    """
    counts = pieces.groupBy("chunk", "length").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_packs(histogram, max_length)
    slots = _slots(plan)
    packs = np.array([n for n, _ in plan], np.int64)
    fills = np.array([sum(length * copies for length, copies in parts) for _, parts in plan], np.int64)
    first = np.cumsum(packs) - packs

    earlier = W.partitionBy("length").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    before = counts.select("chunk", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["chunk", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    kept = [c for c in pieces.columns if c not in ("chunk", "nth")]

    def place(batches):
        for b in batches:
            length, rank = b["length"].to_numpy(), b["rank"].to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for one in np.unique(length):
                rows, at = slots[int(one)], np.flatnonzero(length == one)
                slot = rows[np.searchsorted(rows[:, 0], rank[at], side="right") - 1]
                nth = rank[at] - slot[:, 0]
                sequence[at] = slot[:, 1] + nth // slot[:, 2]
                offset[at] = slot[:, 3] + nth % slot[:, 2] * one
            fill = fills[np.searchsorted(first, sequence, side="right") - 1] if len(length) else length
            padded = np.where(fill & (fill - 1), max_length, fill)
            yield pa.RecordBatch.from_arrays([b[c] for c in kept] + [pa.array(x) for x in (sequence, offset, padded)],
                                             names=[*kept, "sequence_id", "offset", "padded_length"])

    types = dict(pieces.dtypes)
    ddl = ", ".join(f"{c} {types[c]}" for c in kept)
    return map_batches(
        ranked.select(*kept, "rank"), place, f"{ddl}, sequence_id bigint, offset bigint, padded_length bigint")


def pack_documents(docs: DataFrame, tokenizer: str, max_length: int = 2048) -> DataFrame:
    """Cut and pack all documents; one row per piece with its place. An empty table gives no rows."""
    return pack_pieces(stored(pieces_of(docs, tokenizer, max_length), "packing"), max_length)


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return pack_documents(documents(spark, base_dir), tokenizer_path(tokenizer))
