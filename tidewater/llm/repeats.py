"""Passages that repeat within and across documents, by suffix arrays and common-prefix interval trees.

A window of ``min_bytes`` bytes always holds an anchor: the 32-byte string
with the least hash among those inside it. Copies of a window hold the same
anchor at the same place, so only occurrences of one anchor need comparing.
The strings that start at an anchor's occurrences are sorted (a sparse suffix
array), the common prefixes of neighbours give a tree of intervals, and the
left contexts of each interval's members, read backwards, give a second tree.
Each pair of nodes is a maximal repeat with all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.blocks import bounds, corpus_counts, joined, make_blocks, part_count, texts_of, with_answers
from tidewater.llm.common import documents, map_rows, mix, pack, unpack

_ANCHOR = 32  # bytes, a power of two
_REPORT_DDL = ("doc_id bigint, carried string, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, "
               "kept_sha256 string")


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:size - width], values[width - size:]) if size < width else values


def anchors(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 64-bit keys of the anchors of all windows of ``min_bytes`` bytes."""
    if len(text) < min_bytes:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    raw = np.frombuffer(text, np.uint8)
    hashes, size = raw.astype(np.uint32) * np.uint32(0x9E3779B1), 1
    while size < _ANCHOR:
        hashes = (hashes[:-size] ^ (hashes[:-size] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + hashes[size:]
        size *= 2
    width = min_bytes - _ANCHOR + 1
    least = _slide(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint32)
    at = np.flatnonzero(hashes == _slide(np.concatenate([edge, least, edge]), width, np.maximum))
    words = np.lib.stride_tricks.sliding_window_view(raw, _ANCHOR)[at].view(np.uint64)
    keys = np.zeros(len(at), np.uint64)
    for column in words.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1))
    return at, keys


def _block_anchors(min_bytes: int, tag: int, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    keys = [anchors(t, min_bytes)[1] for t in texts]
    return np.unique(np.concatenate(keys), return_counts=True)


def interval_tree(strings: list[bytes]) -> list[tuple[int, int, int]]:
    """Intervals ``(common prefix, start, end)`` of sorted strings, by one scan with a stack.

    Every maximal range of at least two neighbours that share a prefix is one
    interval.
    """
    out, stack = [], [(0, 0)]  # (common prefix, start)
    for i in range(1, len(strings) + 1):
        common = -1
        if i < len(strings):
            a, b = strings[i - 1], strings[i]
            common = min(len(a), len(b))
            if a[:common] != b[:common]:
                differ = int.from_bytes(a[:common], "big") ^ int.from_bytes(b[:common], "big")
                common -= (differ.bit_length() + 7) // 8
        start = i - 1
        while stack and stack[-1][0] > common:
            prefix, start = stack.pop()
            if i - start > 1:
                out.append((prefix, start, i))
        if common >= 0 and (not stack or stack[-1][0] < common):
            stack.append((common, start))
    return out


def maximal_repeats(occurrences: list[tuple], min_bytes: int):
    """Yield ``(right, members, groups)`` for the repeats of ``min_bytes`` or more through one anchor.

    An occurrence is ``(place, left context backwards, text from the anchor)``.
    Each group ``(left, start, end)`` is a maximal repeat with all its
    occurrences, ``members[start:end]``: it spans ``left`` bytes before the
    anchor and ``right`` from it on, and any extension would part its members.
    Inner groups come before those that hold them.
    """
    occurrences = sorted(occurrences, key=lambda o: o[2])
    for right, start, end in interval_tree([o[2] for o in occurrences]):
        members = sorted(occurrences[start:end], key=lambda o: o[1])
        groups = [g for g in interval_tree([o[1] for o in members]) if g[0] + right >= min_bytes]
        if groups:
            yield right, members, groups


def later_occurrences(occurrences: list[tuple], min_bytes: int) -> dict[tuple, tuple[int, int]]:
    """Place -> bytes before and after the anchor that a repeat covers there which also occurs at an earlier place.

    All repeats of a place hold its anchor, so together they are one span.
    """
    gone: dict[tuple, tuple[int, int]] = {}
    for right, members, groups in maximal_repeats(occurrences, min_bytes):
        earliest = [place for place, _, _ in members]
        after = list(range(1, len(members) + 1))  # a finished group is one step, and only its earliest place goes on
        for left, start, end in groups:
            at, first = start, earliest[start]
            while (at := after[at]) < end:
                later = max(first, earliest[at])
                first = min(first, earliest[at])
                most = gone.get(later, (0, 0))
                gone[later] = max(left, most[0]), max(right, most[1])
            earliest[start], after[start] = first, end
    return gone


def _send_contexts(min_bytes: int, parts: int):
    """From blocks with anchor counts to the surroundings of repeated anchors, by key range.

    Of equal surroundings within a block only the first can be a first
    occurrence; the others go along as spans that are known to repeat.
    """
    reach = min_bytes - _ANCHOR

    def run(rows):
        for block, ids, sizes, text, answers in rows:
            texts = texts_of(sizes, text)
            found = [anchors(t, min_bytes) for t in texts]
            keys = np.concatenate([k for _, k in found])
            if not len(keys):
                continue
            at = np.concatenate([p for p, _ in found])
            doc = np.repeat(np.arange(len(texts)), [len(p) for p, _ in found])
            order_id = np.array([2**63 - 1 if i is None else i for i in ids])
            repeated = joined(answers)[np.searchsorted(np.unique(keys), keys)] > 1
            keys, at, doc = keys[repeated], at[repeated], doc[repeated]
            order = np.lexsort((at, doc, order_id[doc], keys))
            keys, at, doc = keys[order], at[order], doc[order]
            edges = bounds(keys, parts)
            for part, (s, e) in enumerate(zip(edges[:-1], edges[1:])):
                seen, kept, strings, lefts, spans = set(), [], [], [], []
                for i, key, d, p in zip(range(s, e), keys[s:e].tolist(), doc[s:e].tolist(), at[s:e].tolist()):
                    start = max(0, p - reach)
                    context = texts[d][start:p + min_bytes]
                    if len(context) >= min_bytes:
                        if (key, p - start, context) in seen:
                            spans += d, start, start + len(context)
                        else:
                            seen.add((key, p - start, context))
                            kept.append(i)
                            strings.append(context)
                            lefts.append(p - start)
                if kept:
                    columns = np.stack([keys[kept].view(np.int64), order_id[doc[kept]], doc[kept], at[kept],
                                        np.array(lefts), np.array([len(c) for c in strings])])
                    yield (part, block, pack(columns.ravel()), zstandard.ZstdCompressor(level=3).compress(b"".join(strings)),
                           pack(np.array(spans, np.int64)))

    return run


def _find_spans(min_bytes: int):
    """From surroundings grouped by key range to the spans that also occur earlier, by block."""
    def spans(held):
        out = defaultdict(list)
        raw = b"".join(zstandard.ZstdDecompressor().decompress(contexts) for _, _, contexts, _ in held)
        columns = np.concatenate([unpack(c, np.int64).reshape(6, -1) for _, c, _, _ in held], axis=1)
        block = np.repeat([h[0] for h in held], [len(unpack(h[1], np.int64)) // 6 for h in held])
        for own_block, _, _, known in held:
            out[own_block].append(unpack(known, np.int64))
        ends = np.cumsum(columns[5])
        rows = np.stack([columns[1], block, columns[2], columns[3], ends - columns[5], columns[4], ends], axis=1)
        order = np.argsort(columns[0], kind="stable")
        edges = np.flatnonzero(np.diff(columns[0][order], prepend=~columns[0][order[:1]], append=~columns[0][order[-1:]]))
        many = np.flatnonzero(np.diff(edges) > 1)
        for s, e in zip(edges[many].tolist(), edges[many + 1].tolist()):
            occurrences = [(tuple(place), raw[start:start + left][::-1], raw[start + left:end])
                           for *place, start, left, end in rows[order[s:e]].tolist()]
            spans_of = defaultdict(list)
            for (_, own_block, doc, at), (left, right) in later_occurrences(occurrences, min_bytes).items():
                spans_of[own_block] += doc, at - left, at + right
            for own_block, flat in spans_of.items():
                out[own_block].append(np.array(flat, np.int32 if max(flat) < 2**31 else np.int64))
        for own_block, found in out.items():
            if any(map(len, found)):
                yield own_block, pack(np.concatenate(found).astype(np.int64))

    def run(rows):
        part, held = None, []
        for own_part, *row in rows:
            if own_part != part and held:
                yield from spans(held)
                held = []
            part = own_part
            held.append(row)
        if held:
            yield from spans(held)

    return run


def _cut(whole_characters: bool):
    """Take the spans out of each document of a block."""
    def run(rows):
        for ids, carried, sizes, text, found in rows:
            texts = texts_of(sizes, text)
            spans = np.concatenate([unpack(s, np.int64) for s in found or []] or [np.zeros(0, np.int64)]).reshape(-1, 3)
            spans = spans[np.argsort(spans[:, 0], kind="stable")]
            edges = np.searchsorted(spans[:, 0], np.arange(len(texts) + 1))
            for i, (doc_id, carry, raw) in enumerate(zip(ids, carried, texts)):
                own = spans[edges[i]:edges[i + 1]]
                if not len(own):
                    yield doc_id, carry, len(raw), 0, 0, raw, hashlib.sha256(raw).hexdigest()
                    continue
                depth = np.zeros(len(raw) + 1, np.int64)
                np.add.at(depth, own[:, 1], 1)
                np.add.at(depth, own[:, 2], -1)
                gone = np.cumsum(depth)[:-1] > 0
                data = np.frombuffer(raw, np.uint8)
                if whole_characters:  # a character goes only if all its bytes do
                    first = np.flatnonzero((data & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(np.append(first, len(raw))))
                kept = data[~gone].tobytes()
                runs = int(gone[0]) + np.count_nonzero(gone[1:] & ~gone[:-1])
                yield doc_id, carry, len(raw), int(gone.sum()), runs, kept, hashlib.sha256(kept).hexdigest()

    return run


def remove_repeats(docs: DataFrame, min_bytes: int = 100, whole_characters: bool = False,
                   carry: Column | None = None) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte string that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier start in the same
    document; rows that repeat an id follow each other in storage order, and a
    null id comes last. Strings are judged on the input and never cross
    documents. Returns ``doc_id, carried, n_bytes, n_removed, n_spans, kept
    (the remaining bytes), kept_sha256``. A null text is empty; an empty table
    gives no rows. ``whole_characters`` leaves a character in place unless all
    its bytes go, so that ``kept`` is valid UTF-8. ``carry`` is a string column
    returned with each document.
    """
    blocks = make_blocks(docs, "repeats_blocks", carry=carry)
    parts = part_count(blocks)
    answers = corpus_counts(blocks, parts, partial(_block_anchors, min_bytes))
    contexts = map_rows(with_answers(blocks, answers).select("block", "doc_ids", "sizes", "text", "answers"),
                        _send_contexts(min_bytes, parts),
                        "part int, block bigint, columns binary, contexts binary, known binary", per_batch=16)
    spans = map_rows(contexts.repartition(parts, "part").sortWithinPartitions("part", "block"), _find_spans(min_bytes),
                     "block bigint, spans binary", per_batch=16)
    found = spans.groupBy("block").agg(F.collect_list("spans").alias("spans"))
    return map_rows(blocks.join(found, "block", "left").select("doc_ids", "carried", "sizes", "text", "spans"),
                    _cut(whole_characters), _REPORT_DDL)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses when passages of 100 bytes or more are kept only where they first occur."""
    return remove_repeats(documents(spark, base_dir)).drop("carried", "kept")
