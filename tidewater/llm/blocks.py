"""Documents in compressed blocks, and corpus-wide counts of the keys that blocks hold.

Some statistics concern far more keys (word pairs, passages) than a row-wise
shuffle should carry. Here a block of whole documents sends its distinct keys
once, as one compressed array per key range; the range's owner adds up the
counts of all blocks and answers each block with an array in the same order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import map_rows, pack, partition_id, stored, unpack, utf8

_BLOCK_DDL = "block bigint, tag int, doc_ids array<bigint>, carried array<string>, sizes binary, text binary"
_ANSWER = "block bigint, part int, counts binary"
# About this many blocks' worth of keys go to one owner. Fewer would let the number of arrays outgrow the data.
_BLOCKS_PER_PART = 2


def make_blocks(docs: DataFrame, job: str, tag: Column | None = None, carry: Column | None = None,
                block_bytes: int = 8 << 20) -> DataFrame:
    """Store whole documents in blocks of about ``block_bytes`` of text.

    Documents with different ``tag`` values never share a block. ``carry`` is a
    string that stays with each document.
    """
    def run(rows):
        number, held = partition_id() << 33, {}

        def block(tag):
            nonlocal number
            ids, carried, texts, _ = held.pop(tag)
            number += 1
            sizes = pack(np.array([len(t) for t in texts], np.int64))
            return number - 1, tag, ids, carried, sizes, zstandard.ZstdCompressor(level=3).compress(b"".join(texts))

        for doc_id, text, tag, carried in rows:
            ids, carries, texts, size = held.setdefault(tag, [[], [], [], [0]])
            ids.append(doc_id)
            carries.append(carried)
            texts.append(text)
            size[0] += len(text)
            if size[0] >= block_bytes:
                yield block(tag)
        for tag in list(held):
            yield block(tag)

    nothing = F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), utf8().alias("text"),
                       F.coalesce(tag, F.lit(0)).cast("int").alias("tag") if tag is not None else F.lit(0).alias("tag"),
                       (carry if carry is not None else nothing).alias("carried"))
    return stored(map_rows(rows, run, _BLOCK_DDL, per_batch=1), job)


def texts_of(sizes: bytes, text: bytes) -> list[bytes]:
    """The documents' UTF-8 texts of one block."""
    raw = zstandard.ZstdDecompressor().decompress(text)
    ends = np.cumsum(unpack(sizes, np.int64)).tolist()
    return [raw[s:e] for s, e in zip([0, *ends], ends)]


def part_count(blocks: DataFrame) -> int:
    """How many owners share the keys: in proportion to the number of blocks."""
    return max(8, blocks.count() // _BLOCKS_PER_PART)


def bounds(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal key ranges begins and ends in sorted 64-bit keys."""
    edges = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def corpus_counts(blocks: DataFrame, parts: int, keys_of: Callable[[int, list[bytes]], tuple]) -> DataFrame:
    """For each block and key range, the corpus-wide counts of the block's distinct keys.

    ``keys_of(tag, texts)`` returns the block's sorted distinct 64-bit keys and
    how often it adds each to the corpus counts. A row with a null ``block``
    holds, per range, the number of odd keys counted at least once and the sum
    of their counts.
    """
    def ask(rows):
        for block, tag, sizes, text in rows:
            keys, counts = keys_of(tag, texts_of(sizes, text))
            at = bounds(keys, parts)
            for part, (s, e) in enumerate(zip(at[:-1], at[1:])):
                if e > s:
                    yield (part, block, int(e - s), pack(np.diff(keys[s:e], prepend=np.uint64(0))),
                           pack(counts[s:e].astype(np.uint32)))

    def own(rows):
        part, held = None, []

        def answers():
            keys = np.concatenate([np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for _, _, k, _ in held])
            counts = np.concatenate([unpack(c, np.uint32) for _, _, _, c in held])
            order = np.argsort(keys)
            keys = keys[order]
            new = np.diff(keys, prepend=~keys[:1]) != 0
            totals = np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new))
            odd = (keys[new] & np.uint64(1)).astype(bool)
            counts = np.empty(len(keys), np.int64)
            counts[order] = totals[np.cumsum(new) - 1]
            start = 0
            for block, size, _, _ in held:
                yield block, part, pack(counts[start:start + size])
                start += size
            yield None, part, pack(np.array([np.count_nonzero(totals[odd]), totals[odd].sum()], np.int64))

        for own_part, *request in rows:
            if own_part != part and held:
                yield from answers()
                held = []
            part = own_part
            held.append(request)
        if held:
            yield from answers()

    asked = map_rows(blocks.select("block", "tag", "sizes", "text"), ask,
                     "part int, block bigint, size bigint, keys binary, counts binary", per_batch=16)
    return map_rows(asked.repartition(parts, "part").sortWithinPartitions("part"), own, _ANSWER, per_batch=16)


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Blocks with ``answers``: the arrays of all key ranges, which :func:`joined` puts in key order."""
    gathered = answers.where("block is not null").groupBy("block").agg(
        F.collect_list(F.struct("part", "counts")).alias("answers"))
    return blocks.join(gathered, "block", "left")


def joined(answers: list[dict] | None) -> np.ndarray:
    """The corpus-wide counts aligned with a block's sorted distinct keys."""
    parts = sorted(answers or [], key=lambda a: a["part"])
    return np.concatenate([unpack(a["counts"], np.int64) for a in parts]) if parts else np.zeros(0, np.int64)
