"""Token-id files: documents as ORC rows of ids, in ascending document order.

ORC suits ids well: integers are run-length encoded per stripe, each stripe is
an independent unit of reading, and row indexes with Bloom filters on the
document id let a reader skip the stripes that cannot hold a wanted document.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.llm.common import documents, map_batches, partition_id
from tidewater.llm.tokens import tokenizer_path, worker_encoder
from tidewater.session import job_dir

_ROW = pa.schema([("doc_id", pa.int64()), ("file", pa.int32()), ("start_in_file", pa.int64()),
                  ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])
_ROW_DDL = "doc_id bigint, file int, start_in_file bigint, n_tokens bigint, ids array<int>"
# Rows are handed on once they hold this many bytes of ids, so long documents do not pile up.
_BATCH_BYTES = 16 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                      stripe_bytes: int = 16 << 20, rows_per_index: int = 1000) -> None:
    """Encode every whole text with ``tokenizer`` and write its ids, then ``end_id``, to ORC files in ``path``.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null text is
    empty (only ``end_id``). A null ``doc_id`` sorts first. Rows that share a
    ``doc_id`` are kept, ordered by text. File ``n`` holds smaller ids than file ``n + 1``.
    An empty table writes no rows.
    """
    def encode(batches):
        encoder, file, start = worker_encoder(tokenizer), partition_id(), 0
        end = np.uint32(end_id).tobytes()
        ids, packed, held = [], [], 0

        def rows():
            nonlocal start
            sizes = np.array([len(p) // 4 for p in packed], np.int64)
            ends = np.cumsum(sizes)
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values)
            columns = [pa.array(ids, pa.int64()), pa.array(np.full(len(ids), file, np.int32)),
                       pa.array(start + ends - sizes), pa.array(sizes), lists]
            start += int(ends[-1])
            return pa.RecordBatch.from_arrays(columns, schema=_ROW)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                packed.append(encoder.encode(text.as_py()) + end)
                held += len(packed[-1])
                if held >= _BATCH_BYTES:
                    yield rows()
                    ids, packed, held = [], [], 0
        if ids:
            yield rows()

    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (map_batches(ordered, encode, _ROW_DDL)
         .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
         .option("orc.row.index.stride", str(rows_per_index)).option("orc.stripe.size", str(stripe_bytes))
         .orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of token files in ``path`` with ``start``, the number of ids of all documents before each.

    ``doc_ids`` keeps those documents only; the filter reaches the scan, which
    skips stripes by their statistics and Bloom filters.
    """
    rows = spark.read.schema(_ROW_DDL).orc(path)
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))  # one row for each file
    before = F.coalesce(F.sum("size").over(W.orderBy("file").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    if doc_ids is not None:
        rows = rows.where(F.col("doc_id").isin(doc_ids))
    # each executor gets the few sizes, so the ids stay where they are read
    return (rows.join(F.broadcast(sizes.select("file", before.alias("before"))), "file")
                .select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"))


def id_checksums(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    def digest(batches):
        for b in batches:
            ids = b["ids"]
            values, at = np.asarray(ids.values).astype("<u4", copy=False), np.asarray(ids.offsets)
            crc = [zlib.crc32(values[s:e]) for s, e in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["start"], b["n_tokens"], pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_batches(rows, digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_report(spark: SparkSession, base_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Write the documents' token files, read them back and report each document's place, size and checksum."""
    path = job_dir(spark, "token_files")
    write_token_files(documents(spark, base_dir), path, tokenizer_path(tokenizer))
    return id_checksums(read_token_files(spark, path))
