"""The corpus pipeline's stages on small tables, with columns and values that could get lost on the way."""

from __future__ import annotations

import datetime
import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id bigint, text string, lang string, n_chars bigint, row_key string, quality_score double, at timestamp, "
          "`group` int, tags array<string>")
AT = datetime.datetime(2026, 6, 1, 12, 0, 0, 123456)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made up for the test: lines of random words, labelled good, against runs of one letter, labelled bad."""
    rng = random.Random(2)
    say = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(n))
    shared = say(40)
    texts = {i: f"{say(30)}.\n{say(20)}." for i in range(60)} | {i: "# " * 40 + str(i) for i in range(60, 120)}
    texts |= {200: texts[0], 201: f"{say(5)} {shared}", 202: f"{say(5)} {shared}", 203: None, 204: ""}
    rows = [(i, t, "en", 1, f"k{i}", 0.25, AT, 3, ["a"]) for i, t in texts.items()] + [(None, say(30), "en", 1, "none", 0.25, AT, 3, None)]
    folder = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), {r[4]: r for r in rows}


def read(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_quality_rejects_bad_documents_only(spark, tables):
    folder, rows = tables
    kept = {r.row_key: tuple(r) for r in corpus_pipeline.keep_good(spark, read(spark, folder), folder).collect()}
    assert {f"k{i}" for i in range(60)} <= kept.keys() and not {f"k{i}" for i in range(60, 120)} & kept.keys()
    assert all(rows[k] == r for k, r in kept.items())


def test_repeated_passages_go_and_other_columns_stay(spark, tables):
    folder, rows = tables
    for docs in (read(spark, folder), read(spark, folder).repartition(2)):
        cut = {r.row_key: r for r in corpus_pipeline.keep_first_passages(spark, docs, folder).collect()}
        assert cut.keys() == rows.keys()
        for k, r in cut.items():
            assert tuple(r)[4:] == rows[k][4:] and (r.doc_id, r.n_chars) == (rows[k][0], len(r.text))
        assert cut["k0"].text == rows["k0"][1] and not cut["k200"].text
        assert cut["k201"].text == rows["k201"][1] and len(cut["k202"].text) < 60


def test_the_whole_pipeline_packs_each_text_once(spark, tables):
    folder, _ = tables
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in pieces}
    assert set(range(1, 60)) <= ids and len(ids & {0, 200}) == 1 and not ids & set(range(60, 120)) and None in ids


def test_empty_tables(spark, tables):
    folder, _ = tables
    nothing = read(spark, folder).where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0, name
