"""Corpus operators against brute force on small tables that hold nulls, empty texts, repeats and odd columns."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from tidewater.llm import (exact_dedup, language_model, license_scan, packing, pivot_index, quality, repeats, simhash,
                           token_files, unigram_pieces)
from tidewater.llm.tokens import FastEncoder, tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, entry bigint, key string, code string, block string"


def frame(spark, texts: dict):
    """Documents with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, None, 7, "k", None, "b") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: random words with copies, near copies, shared passages and edge cases."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8))) for _ in range(60)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = say(60)
    out = {i: say(rng.randrange(5, 90)) for i in range(60)}
    out |= {60 + i: f"{say(9)}\n{passage} {say(9)}" for i in range(12)}
    out |= {80 + i: out[i] for i in range(8)} | {90: " " + out[3] + "  ", 91: None, 92: "", 93: " \n", 94: "x"}
    out |= {95: "the " * 200, 96: "the " * 300, 97: say(4000), 98: "licensed CC-BY 4.0. All rights reserved, cc by"}
    return out


def test_token_files_round_trip(spark, texts, tmp_path):
    encoder = FastEncoder(tokenizer_path("word_bpe_49k.json"))
    token_files.write_token_files(frame(spark, texts), str(tmp_path / "ids"), tokenizer_path("word_bpe_49k.json"))
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(rows, sorted(texts.items()), strict=True):
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.ids) == (doc_id, start, ids)
        start += len(ids)
    some = token_files.read_token_files(spark, str(tmp_path / "ids"), [97, 5])
    assert {r.doc_id: r.start for r in some.collect()} == {r.doc_id: r.start for r in rows if r.doc_id in (5, 97)}


def test_reading_token_files_moves_no_ids(spark, texts, tmp_path):
    token_files.write_token_files(frame(spark, texts), str(tmp_path / "ids"), tokenizer_path("word_bpe_49k.json"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the files were large
    try:
        rows = token_files.read_token_files(spark, str(tmp_path / "ids"))
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == len(texts)
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_fast_encoder_equals_the_library():
    rng = random.Random(1)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = FastEncoder(tokenizer_path(name), bound=50)
        for _ in range(2000):
            text = "".join(rng.choice("aB é\n\t'sÀßü09.,İΣ́\x1c\x85中😀 ") for _ in range(rng.randrange(40)))
            want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert encoder.encode(text) == np.array(want, "<u4").tobytes()
        for text in ("a" * 5000, " " * 2_000_000, "\n " * 5000 + "x", "the <|endoftext|> end"):
            want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert encoder.encode(text) == np.array(want, "<u4").tobytes()


def test_packing_places_each_id_once(spark, texts):
    rows = packing.pack_documents(frame(spark, texts), tokenizer_path("byte_bpe_50k.json"), 256).collect()
    encoder = FastEncoder(tokenizer_path("byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.padded_length))
    for doc_id, text in texts.items():
        ids, at = encoder.encode(text) + b"\x01\0\0\0", 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[4 * at:4 * (at + r.length)]))
            at += r.length
        assert at == len(ids) // 4 == r.doc_tokens
    for placed in sequences.values():
        end = 0
        for offset, length, padded in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256 and padded == (end if end & (end - 1) == 0 else 256)
    assert sorted(sequences) == list(range(len(sequences)))


def test_packing_plan_is_tight():
    rng = random.Random(2)
    histogram = {rng.randrange(1, 2049): rng.randrange(1, 500) for _ in range(700)}
    plan = packing.plan_packs(histogram, 2048)
    placed = {}
    for packs, parts in plan:
        assert sum(length * copies for length, copies in parts) <= 2048
        for length, copies in parts:
            placed[length] = placed.get(length, 0) + packs * copies
    assert placed == histogram
    assert sum(length * n for length, n in histogram.items()) > 0.97 * 2048 * sum(packs for packs, _ in plan)


@pytest.mark.parametrize("capacity", [32 << 20, 200])
def test_exact_copies(spark, texts, capacity):
    normal = {i: (t or "").translate(dict.fromkeys(map(ord, " \t\n\x0b\x0c\r"))) for i, t in texts.items()}
    groups = {}
    for i, t in normal.items():
        groups.setdefault(t, []).append(i)
    rows = exact_dedup.find_copies(frame(spark, texts), capacity).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[normal[r.doc_id]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        want = hashlib.sha256(normal[r.doc_id].encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, len(group), r.doc_id == keep, want)


def test_near_copies(spark, texts):
    changed = texts | {200 + i: (texts[97] + " tail") + f" w{i}" for i in range(20)}
    codes = {i: simhash.fingerprint((t or "").encode(), 3) for i, t in changed.items()}
    words = (changed[5]).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), seed=42) for i in range(len(words) - 2)]
    assert codes[5] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in changed}
    for _ in changed:
        for i in changed:
            near = min(component[j] for j in changed if (codes[i] ^ codes[j]).bit_count() <= 3)
            component[i] = min(component[i], near)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame(spark, changed)).collect()}
    assert got == {i: (f"{codes[i]:016x}", component[i]) for i in changed}


def test_near_links_of_a_dense_group_in_small_trees(spark):
    rng = random.Random(4)
    codes = {0x0F0F << 40}
    while len(codes) < 400:
        codes.add(rng.choice(sorted(codes)) ^ 1 << rng.randrange(40))
    far = {rng.getrandbits(63) for _ in range(50)}
    links = simhash.near_links(spark.createDataFrame([(c,) for c in codes | far], "code bigint"), 3, tree_size=50)
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert {roots[c] for c in codes} == {min(codes)} and not far & set(roots)


def test_repeated_passages(spark, texts):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            window = raw[p:p + 100]
            if window in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(part != b"" for part in bytes(gone).split(b"\0"))
        want[i] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    rows = repeats.remove_repeats(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == want
    whole = repeats.remove_repeats(frame(spark, texts), whole_characters=True).collect()
    assert all(bytes(r.kept).decode() is not None for r in whole)


def test_interval_tree_against_brute_force():
    strings = sorted([b"abab", b"ab", b"abc", b"b", b"ba", b"bab", b"bab", b"c"])
    common = lambda s, e: len(os.path.commonprefix(strings[s:e]))
    want = {(common(s, e), s, e) for s in range(8) for e in range(s + 2, 9)
            if (s == 0 or common(s - 1, e) < common(s, e)) and (e == 8 or common(s, e + 1) < common(s, e))}
    assert set(repeats.interval_tree(strings)) == want


def test_language_scores(spark, texts):
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    counts = {}
    for i, words in tokens.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            for w in words:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    rows = language_model.score_documents(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        seen = [counts.get(w, 0) for w in tokens[r.doc_id]]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(seen), np.count_nonzero(seen), total)
        assert r.base_score == pytest.approx(sum(np.log10((c + 1) / (total + len(counts) + 1)) for c in seen))
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) and r.score < 0
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 1.05


def test_language_weights_leave_out_a_document_s_own_counts(spark, texts):
    docs = {i: ["<s>", *(t or "").encode().lower().split(), "</s>"] for i, t in texts.items()}
    share = {i: zlib.crc32(str(i).encode()) % 7 for i in docs}
    word, pair, table = Counter(), Counter(), Counter()
    for i, words in docs.items():
        if share[i] != 2:
            word.update(words)
            pair.update(zip(words, words[1:]))
    total, types = sum(word.values()) - word["<s>"], len(word) - 1
    step = lambda part, whole: round(-np.log2(part / whole) * 8) if part else -1
    for words in (docs[i] for i in docs if share[i] == 3):
        others, pairs = word - Counter(words), pair - Counter(zip(words, words[1:]))
        for a, b in zip(words, words[1:]):
            table[others[a].bit_length(), step(pairs[a, b], others[a]), step(others[b], total - len(words) + 1)] += 1
    weights = language_model.learn_weights([(*cell, n) for cell, n in table.items()], types)
    for r in language_model.score_documents(frame(spark, texts)).collect():
        want = 0
        for a, b in zip(docs[r.doc_id], docs[r.doc_id][1:]):
            w = weights[word[a].bit_length()]
            want += np.log10(w[0] * pair[a, b] / max(word[a], 1) + w[1] * word[b] / total + w[2] / (types + 1))
        assert r.score == pytest.approx(want)


def test_licenses(spark, texts):
    rows = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    r = rows[98]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (10, 3, 1, 8, "cc-by,reserved")
    assert r.labels == "cc-by,cc-by-4.0,reserved" and 0.9 < r.score <= 1
    assert (rows[91].n_words, rows[91].n_base, rows[91].first_word, rows[91].labels, rows[91].score) == (0, 0, None, "", 0)


def test_licence_rules_suppress_contained_detections():
    rules = license_scan.load_rules()
    assert len(rules) > 200
    words, _ = license_scan.words_of(b"Released under the Apache License, Version 2.0 and the MIT License")
    assert [(d.label, d.first, d.end) for d in license_scan.detect(words, rules)] == [("apache-2.0", 3, 8), ("mit", 9, 12)]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1)))]
    rows += [(3000 + i, rows[7][1]) for i in range(1500)]  # one common vector
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [None] + [1.0] * 15), (9060, [float("nan")] * 16), (9080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    vectors = pivot_index.usable_vectors(table)
    found = {}
    for r in pivot_index.nearest(vectors.where("id % 100 = 0"), vectors, k=10, least=400, block_rows=2000).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = 0
    assert set(found) == set(range(0, 4500, 100))
    for q, got in found.items():
        scores = (x * x[q]).sum(axis=1)
        want = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        assert [rank for rank, _, _ in sorted(got)] == list(range(1, 11))
        assert all(score == scores[i] for _, i, score in got)
        hits += len({i for _, i, _ in got} & set(want))
    assert hits >= 0.9 * 10 * len(found)


@pytest.mark.parametrize("kind", ["narrow cone", "near-equal crowd"])
def test_nearest_vectors_that_are_much_alike(spark, kind):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 32))
    if kind == "narrow cone":
        x += 20
    else:
        x[1000:] = x[0] + 1e-3 * x[1000:]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = pivot_index.usable_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id int, embedding array<double>"))
    found = {}
    for r in pivot_index.nearest(vectors.where("id % 50 = 0"), vectors, k=10, least=400).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    want = {q: set([i for i in np.argsort(-(x * x[q]).sum(axis=1)) if i != q][:10]) for q in range(0, 4000, 50)}
    assert sum(len(found[q] & want[q]) for q in want) >= 0.97 * 10 * len(want)


def test_nearest_vectors_of_each_length(spark):
    rng = np.random.default_rng(7)
    x = {i: rng.normal(size=8 if i % 3 else 5) for i in range(300)} | {300: np.ones(2)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in x.items()], "vec_id int, embedding array<double>")
    vectors = pivot_index.usable_vectors(table)
    found = {}
    for r in pivot_index.nearest(vectors, vectors, k=5, block_rows=60).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(300):
        alike = [i for i in x if len(x[i]) == len(x[q]) and i != q]
        assert found[q] == sorted(alike, key=lambda i: -(x[i] * x[q]).sum())[:5]
    assert 300 not in found


def test_quality_on_held_out_documents(spark, sf_mid):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    rows = quality.quality_scores(spark, sf_mid).collect()
    judged = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(judged) > 50 and np.mean(judged) > 0.95
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)


def test_streaming_pieces_are_the_best_split(spark, texts):
    codec = unigram_pieces.PieceCodec(tokenizer_path("piece_bpe_32k.model"))
    score = lambda ids: sum(codec._pieces[p][1] if (p := by_id.get(i)) else codec._unknown for i in ids)
    by_id = {i: piece for piece, (i, _) in codec._pieces.items()}
    for text in ("abcdeab", "hello world", " the theory", "aaaaaaaaaaaaaaaaaaaa"):
        plain = unigram_pieces.SPACE + text.replace(" ", unigram_pieces.SPACE)
        best = [0.0] + [-np.inf] * len(plain)
        for end in range(1, len(plain) + 1):
            for start in range(end):
                if plain[start:end] in codec._pieces:
                    best[end] = max(best[end], best[start] + codec._pieces[plain[start:end]][1])
        assert score(codec.encode(text)) == pytest.approx(best[-1]) and codec.decode(codec.encode(text)) == text
    rows = unigram_pieces.encode_documents(frame(spark, texts), tokenizer_path("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts) and all(r.restored for r in rows)


def test_long_runs_are_handed_on_and_need_no_more_pieces_than_the_model(texts):
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    codec, model = unigram_pieces.PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for run in ("a" * 20_000, "ab" * 9000, "the" * 7000, "-=" * 8000, unigram_pieces.SPACE * 5000):
        parts = list(codec.stream(run))
        assert max(map(len, parts)) <= 4 * codec._longest and [i for p in parts for i in p] == codec._encode_unit(run)
    for text in filter(None, texts.values()):
        assert len(codec.encode(text)) <= len(model.encode(text))


def test_empty_tables_give_no_rows(spark):
    none = frame(spark, {0: "a"}).where("doc_id > 5")
    path = tokenizer_path("byte_bpe_50k.json")
    for df in (exact_dedup.find_copies(none), simhash.near_duplicates(none), repeats.remove_repeats(none),
               language_model.score_documents(none), license_scan.scan_licenses(none), packing.pack_documents(none, path),
               unigram_pieces.encode_documents(none, tokenizer_path("piece_bpe_32k.model"))):
        assert df.count() == 0
    vectors = pivot_index.usable_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>"))
    assert pivot_index.nearest(vectors, vectors).count() == 0


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (None, None), (2, "e" * 300), (2, "e" * 300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    copies = exact_dedup.find_copies(docs).collect()
    assert len(copies) == 6 and sum(r.kept for r in copies) == 3
    assert simhash.near_duplicates(docs).count() == repeats.remove_repeats(docs).count() == 6
    assert language_model.score_documents(docs).count() == license_scan.scan_licenses(docs).count() == 6


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_one_copy, corpus_pipeline.keep_one_version])
def test_stages_keep_one_row_of_each_group(spark, texts, stage):
    a, b, c, d, e = (texts[i] for i in (10, 11, 12, 13, 14))
    rows = [(None, a), (None, b), (None, b), (3, c), (3, c), (3, d), (None, e), (7, e), (5, e)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id bigint, text string, lang string").repartition(3)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(None, a, "en"), (None, b, "en"), (3, c, "en"), (3, d, "en"), (5, e, "en")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
