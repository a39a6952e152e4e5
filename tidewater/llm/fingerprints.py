"""Document fingerprints that tell which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup table: every paragraph's digest is
added to three of its cells. Subtracting two fingerprints cancels what the
versions share. A cell left with a single digest gives it away; taking that
digest out of its other cells frees further ones, until all differing digests
are known. If too many differ for the table's size, the same is done again
with four times as many cells.

A paragraph here ends at a line break or after a sentence, so an edit within a
long line leaves the rest of it recognisable. Repeats of a paragraph count as
paragraphs of their own; the order of paragraphs has no influence.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import documents, map_batches

CELLS = 24  # of a stored fingerprint
_ENDS = ".!?。！？\n"
_PARAGRAPH = re.compile(rf"[^{_ENDS}]+[{_ENDS}\s]*|[{_ENDS}]+\s*")
_CELL = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_ROWS = 500


def paragraph_digests(text: str | None) -> list[int]:
    """64-bit digests of a text's paragraphs; the seed tells the repeats of one apart."""
    seen: dict[str, int] = {}
    out = []
    for paragraph in _PARAGRAPH.findall(text or ""):
        repeat = seen[paragraph] = seen.get(paragraph, -1) + 1
        out.append(xxhash.xxh64_intdigest(paragraph.encode(), repeat))
    return out


def _mixed(digests: np.ndarray, by: int) -> np.ndarray:
    x = (digests ^ (digests >> np.uint64(31))) * np.uint64(by)
    return x ^ (x >> np.uint64(29))


def _places(digests: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each digest, one in each third of the table."""
    third = cells // 3
    multipliers = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
    return np.stack([_mixed(digests, m) % np.uint64(third) + np.uint64(i * third) for i, m in enumerate(multipliers)]).astype(np.int64)


def _checks(digests: np.ndarray) -> np.ndarray:
    return (_mixed(digests, 0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)


def _add(table: np.ndarray, row: np.ndarray, digests: np.ndarray, sign: np.ndarray | int = 1) -> None:
    """Add digests (or take out those with ``sign`` -1) to the fingerprints ``table[row]``."""
    places = _places(digests, table.shape[1])
    at = (row * table.shape[1] + places).ravel()
    sign = np.broadcast_to(np.asarray(sign, np.int64), digests.shape)
    flat = table.reshape(-1)
    for name, values in (("count", sign), ("digests", digests * sign.astype(np.uint64)), ("checks", _checks(digests) * sign.astype(np.uint32))):
        column = np.ascontiguousarray(flat[name])
        np.add.at(column, at, np.tile(values.astype(column.dtype), 3))
        flat[name] = column


def sketch(texts: list[np.ndarray], cells: int = CELLS) -> np.ndarray:
    """One fingerprint (a row of cells) for each text's paragraph digests."""
    table = np.zeros((len(texts), cells), _CELL)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    _add(table, row, np.concatenate([*texts, np.zeros(0, np.uint64)]).astype(np.uint64))
    return table


def subtract(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cell by cell, fingerprints ``a`` without ``b``."""
    out = np.empty_like(a)
    for name in _CELL.names:
        out[name] = a[name] - b[name]
    return out


def peel(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover the digests in subtracted fingerprints: ``(row, digest, sign)`` of each, and which rows are complete."""
    table, cells = table.copy(), table.shape[1]
    found = []
    while True:
        row, at = np.nonzero(np.abs(table["count"]) == 1)
        cell = table[row, at]
        sign = cell["count"].astype(np.int64)
        digest = cell["digests"] * sign.astype(np.uint64)
        pure = (cell["checks"] * sign.astype(np.uint32) == _checks(digest)) & (_places(digest, cells) == at).any(axis=0)
        # a digest may stand alone in up to three cells
        row, digest, sign = row[pure], digest[pure], sign[pure]
        order = np.lexsort((digest, row))
        once = order[(np.diff(row[order], prepend=-1) != 0) | (np.diff(digest[order], prepend=np.uint64(0)) != 0)]
        row, digest, sign = row[once], digest[once], sign[once]
        if not len(row) or len(found) > cells:
            break
        found.append((row, digest, sign))
        _add(table, row, digest, -sign)
    complete = ~np.any([table[name].any(axis=1) for name in _CELL.names], axis=0)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), complete
    return *[np.concatenate(c) for c in zip(*found)], complete


def differences(a: list[np.ndarray], b: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of texts (as digests), the digests only in the first and only in the second one."""
    out: list = [None] * len(a)
    left, cells = np.arange(len(a)), CELLS
    while len(left):
        table = subtract(sketch([a[i] for i in left], cells), sketch([b[i] for i in left], cells))
        row, digest, sign, complete = peel(table)
        order = np.argsort(row, kind="stable")
        ends = np.searchsorted(row[order], np.arange(len(left) + 1))
        for k in np.flatnonzero(complete):
            own = order[ends[k]:ends[k + 1]]
            out[left[k]] = digest[own][sign[own] > 0], digest[own][sign[own] < 0]
        left, cells = left[~complete], cells * 4
    return out


def as_text(table: np.ndarray) -> list[str]:
    """Fingerprints as base-64 text; :func:`from_text` reads them."""
    return [base64.b64encode(row.tobytes()).decode() for row in table]


def from_text(fingerprints: list[str]) -> np.ndarray:
    return np.stack([np.frombuffer(base64.b64decode(f), _CELL) for f in fingerprints])


def compare_versions(docs: DataFrame, text: str, *others: str) -> DataFrame:
    """``docs`` without the texts, but with ``fingerprints`` of all of them and ``changes`` from ``text`` to each other one.

    A change holds the digests of ``removed`` and ``added`` paragraphs and the
    ``likeness``: the share of common paragraphs among all of both. Two texts
    without any are alike. Null texts are empty.
    """
    texts = [text, *others]
    kept = docs.select(*[c for c in docs.columns if c not in texts])
    change = "struct<likeness: double, removed: array<bigint>, added: array<bigint>>"
    names = [f.name for f in kept.schema] + ["fingerprints", "changes"]

    def run(batches):
        for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, b.num_rows, _ROWS)):
            digests = [[np.array(paragraph_digests(t), np.uint64) for t in batch[c].to_pylist()] for c in texts]
            prints = zip(*[as_text(sketch(d)) for d in digests])
            changes = []
            for other in digests[1:]:
                found = differences(digests[0], other)
                changes.append([{"likeness": _likeness(len(a), len(b), len(r) + len(n)), "removed": r.view(np.int64),
                                 "added": n.view(np.int64)} for a, b, (r, n) in zip(digests[0], other, found)])
            digests_type = pa.list_(pa.int64())
            kind = pa.struct([("likeness", pa.float64()), ("removed", digests_type), ("added", digests_type)])
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in names[:-2]] + [pa.array(map(list, prints), pa.list_(pa.string())),
                                                  pa.array(map(list, zip(*changes)), pa.list_(kind))], names=names)

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema],
                        "fingerprints array<string>", f"changes array<{change}>"])
    return map_batches(docs.select(*kept.columns, *texts), run, schema)


def _likeness(a: int, b: int, different: int) -> float:
    return (a + b - different) / (a + b + different) if a + b else 1.0


def with_next(docs: DataFrame, order: str, text: str, name: str, part_bytes: int = 32 << 20) -> DataFrame:
    """``order, text`` and, as ``name``, the text of the row with the next smaller ``order``; the last row is followed by the first.

    Rows are dealt into ranges of ``order`` of about ``part_bytes`` of text.
    The first row of each range also goes to the range before it, so texts move
    once and no task sees more than a range. Null counts as the smallest value;
    rows that share a value follow each other by text.
    """
    key = F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(order, text, key.alias("key"))
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = int(size // part_bytes) + 1
    cuts = rows.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = sorted({float("-inf"), 0.0, *cuts, float("inf")})
    placed = Bucketizer(splits=splits, inputCol="number", outputCol="part").transform(
        rows.withColumn("number", F.col("key").cast("double"))).drop("number")
    # one row for each range
    firsts = placed.groupBy("part").agg(F.max("key").alias("key"))
    above = F.lead("part").over(Window.orderBy("part"))
    firsts = firsts.select("part", "key", F.coalesce(above, F.min("part").over(Window.partitionBy())).alias("also"))
    own = F.struct(F.col("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("also").alias("part"), F.lit(True).alias("guest"))
    dealt = placed.join(F.broadcast(firsts), ["part", "key"], "left").select(
        order, text, "key", F.explode(F.when(F.col("also").isNull(), F.array(own)).otherwise(F.array(own, guest))).alias("to"))
    in_order = Window.partitionBy("to.part").orderBy("to.guest", F.desc("key"), text)
    return dealt.select(order, text, F.lead(text).over(in_order).alias(name), "to.guest").where("NOT guest").drop("guest")


def version_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to that of an edited version and of the next document.

    The edited version has its second half replaced by the start of the next
    document, in descending order of ids.
    """
    docs = documents(spark, base_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.expr("length(text) div 2").cast("int")
    pairs = with_next(docs, "doc_id", "text", "next_text")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    versions = pairs.withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "text", "edited", "next_text")
    return compare_versions(versions, "text", "edited", "next_text").select(
        "doc_id", "n_chars", "edited_sha256", F.get("fingerprints", F.lit(0)).alias("fingerprint"),
        F.get("fingerprints", F.lit(1)).alias("edited_fingerprint"),
        F.get("changes", F.lit(0))["likeness"].alias("near_edited"), F.get("changes", F.lit(1))["likeness"].alias("near_next"))
