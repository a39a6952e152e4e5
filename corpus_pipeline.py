"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, is written to the
shared folder and read again as the next one's input. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import documents, stored
from tidewater.llm.exact_dedup import find_copies
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality import score_quality, train
from tidewater.llm.repeats import remove_repeats
from tidewater.llm.simhash import near_duplicates
from tidewater.llm.tokens import tokenizer_path
from tidewater.sources.tables import read_table


def unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not have yet: ``name``, with underscores if need be."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels table, does not reject.

    Null texts are judged as empty ones; repeated rows share their fate; an
    empty table gives no rows.
    """
    score = unused(docs, "quality_score")
    scored = score_quality(docs, train(docs, read_table(spark, sf_dir, "labels")), score)
    return scored.where(F.col(score) >= 0.5).drop(score)


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number that tells apart all rows, also those with a null or repeated ``doc_id``; and its column's name.

    In rows read from files the number follows from the file and the row's place
    in it, so it stays the same without a copy. Other rows are stored with it.
    """
    key = unused(docs, "row_key")
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(f"{key}_file"), F.col("_metadata.row_index").alias(key))
    except AnalysisException:
        return stored(docs.withColumn(key, F.monotonically_increasing_id()), "pipeline_rows"), key
    files = sorted(r[0] for r in placed.select(f"{key}_file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame([(f, i << 40) for i, f in enumerate(files)], f"`{key}_file` string, `{key}_base` long")
    # one row for each file
    placed = placed.join(F.broadcast(numbers), f"{key}_file")
    return placed.select(*docs.columns, (F.col(key) + F.col(f"{key}_base")).alias(key)), key


def first_of_each(rows: DataFrame, key: str, groups: DataFrame, *order: Column) -> DataFrame:
    """One row of each group: the first by ``order``, then the one with the smallest ``doc_id``, a null id last.

    ``groups`` holds ``key`` and ``group`` of every row.
    """
    place = F.struct(*order, F.col("doc_id").isNull(), "doc_id", F.col(key).alias("key"))
    first = (rows.select(key, place.alias("place")).join(groups, key)
             .groupBy("group").agg(F.min("place").alias("place")).select(F.col("place.key").alias(key)))
    return rows.join(first, key, "left_semi").drop(key)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the most code points, then the smallest id.

    Null and empty texts are equal; an empty table gives no rows.
    """
    rows, key = with_row_keys(docs)
    copies = find_copies(rows.select(F.col(key).alias("doc_id"), "text"))
    groups = copies.select(F.col("doc_id").alias(key), F.col("keep_id").alias("group"))
    return first_of_each(rows, key, groups, -F.length(F.coalesce("text", F.lit(""))))


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate component.

    Texts without words, null ones too, are alike; an empty table gives no rows.
    """
    rows, key = with_row_keys(docs)
    components = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"))
    return first_of_each(rows, key, components.select(F.col("doc_id").alias(key), F.col("component_id").alias("group")))


def keep_first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 100 bytes or more that occur earlier; no character is cut in two.

    Null texts become empty ones; ``n_chars`` follows the new text, if there is
    such a column. An empty table gives no rows.
    """
    rows, key = with_row_keys(docs)
    cut = remove_repeats(rows, whole_characters=True, carry=F.col(key).cast("string"))
    texts = cut.select(F.col("carried").cast("long").alias(key), F.decode("kept", "UTF-8").alias("text"))
    changed = {"text", "n_chars"}
    others = rows.select(key, *[c for c in docs.columns if c not in changed])
    whole = texts.withColumn("n_chars", F.length("text").cast("long")).join(others, key)
    return whole.select(*docs.columns)


def pack_all(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces, packed into training sequences of at most 2048 tokens.

    Null texts are empty and hold the end mark only; an empty table gives no rows.
    """
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_version),
    ("repeated_passages", keep_first_passages),
    ("packing", pack_all),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
