"""Deleted-interpolation language model over words, scored for every document.

The probability of a word is a mixture of three estimates: its relative
frequency after the previous word, its relative frequency, and a uniform
share. How far each is trusted depends on how often the context was seen:
contexts fall into buckets by frequency, and expectation-maximisation learns
each bucket's weights on a held-out share of the training documents, whose own
occurrences are deleted from the counts they are judged by.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.blocks import corpus_counts, joined, make_blocks, part_count, texts_of, with_answers
from tidewater.llm.common import documents, map_rows, mix, stored, unpack

# Block tags: documents that are counted, those of them that also teach the weights, and those kept out.
COUNTED, WEIGHING, HELD_OUT = 0, 1, 2

# Word keys are odd and pair keys even, so that the words alone can be counted.
_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_BUCKETS = 65  # one for each power of two that a 64-bit count can reach, and one for unseen contexts
_FINE = 8  # steps per power of two in the table of held-out estimates


def _keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word keys, pair keys and the first position of each document; each document ends with an end word."""
    digest, hashes, first = xxhash.xxh64_intdigest, [], []
    end = int(_END)
    for text in texts:
        first.append(len(hashes))
        hashes += [digest(w) for w in text.lower().split()]
        hashes.append(end)
    words = np.array(hashes, np.uint64)
    first = np.array(first, np.int64)
    before = np.roll(words, 1)
    before[first] = _START
    return words | np.uint64(1), mix(before * np.uint64(0x9E3779B97F4A7C15) + words) & ~np.uint64(1), first


def _block_keys(tag: int, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, pairs, _ = _keys(texts)
    keys, counts = np.unique(np.concatenate([words, pairs]), return_counts=True)
    return keys, counts * (tag != HELD_OUT)


def _token_counts(texts: list[bytes], answers: list[dict], documents_counted: int, without_own: bool = False):
    """For every token its corpus count, its count after its context and the context's count.

    ``without_own`` leaves out what the token's own document adds to each.
    """
    words, pairs, first = _keys(texts)
    both = np.concatenate([words, pairs])
    at = np.searchsorted(np.unique(both), both)
    counts = joined(answers)[at]
    if without_own:
        document = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
        _, same, own = np.unique(at * len(first) + np.tile(document, 2), return_inverse=True, return_counts=True)
        counts = counts - own[same]
    word, pair = counts[:len(words)], counts[len(words):]
    context = np.roll(word, 1)
    context[first] = documents_counted - without_own
    return word, pair, context, first


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the power of two below its count."""
    return np.where(context > 0, np.floor(np.log2(np.maximum(context, 1))).astype(np.int64) + 1, 0)


def _held_out_table(counted: int, tokens: int):
    """Count held-out tokens by context bucket and by their two estimates in fine logarithmic steps."""
    def step(part, whole):
        ratio = part / np.maximum(whole, 1)
        return np.where(ratio > 0, np.round(-np.log2(np.maximum(ratio, 1e-300)) * _FINE).astype(np.int64), -1)

    def run(rows):
        for sizes, text, answers in rows:
            word, pair, context, first = _token_counts(texts_of(sizes, text), answers, counted, without_own=True)
            own = np.diff(np.append(first, len(word)))
            cells = np.stack([_bucket(context), step(pair, context), step(word, tokens - np.repeat(own, own))])
            cells, n = np.unique(cells, axis=1, return_counts=True)
            yield from zip(*cells.tolist(), n.tolist())

    return run


def learn_weights(table: list[tuple[int, int, int, int]], vocabulary: int, rounds: int = 50) -> np.ndarray:
    """Mixture weights (pair, word, uniform) of each context bucket, by expectation-maximisation.

    ``table`` holds ``(bucket, pair step, word step, tokens)``. A bucket without
    held-out tokens trusts the word estimate.
    """
    weights = np.tile([0.0, 0.99, 0.01], (_BUCKETS, 1))
    rows = np.array(table, np.int64).reshape(-1, 4)
    for bucket in np.unique(rows[:, 0]):
        _, pair, word, n = rows[rows[:, 0] == bucket].T
        estimates = np.stack([np.where(s < 0, 0.0, 2.0 ** (-s / _FINE)) for s in (pair, word)]
                             + [np.full(len(n), 1 / (vocabulary + 1))])
        w = np.full(3, 1 / 3) if bucket else np.array([0.0, 0.5, 0.5])
        for _ in range(rounds):
            shares = w[:, None] * estimates
            w = (shares / shares.sum(axis=0) * n).sum(axis=1) / n.sum()
        # The uniform share keeps unseen words possible.
        weights[bucket] = (w + [0, 0, 1e-6]) / (1 + 1e-6)
    return weights


def _score(weights: np.ndarray, counted: int, tokens: int, vocabulary: int):
    def run(rows):
        for tag, ids, sizes, text, answers in rows:
            word, pair, context, first = _token_counts(texts_of(sizes, text), answers, counted)
            w = weights[_bucket(context)]
            mixed = (w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(tokens, 1)
                     + w[:, 2] / (vocabulary + 1))
            base = np.log10((word + 1) / (tokens + vocabulary + 1))
            sizes = np.diff(np.append(first, len(word)))
            known = np.add.reduceat((word > 0).astype(np.int64), first)
            for row in zip(ids, sizes.tolist(), known.tolist(), np.add.reduceat(base, first).tolist(),
                           np.add.reduceat(np.log10(mixed), first).tolist()):
                yield row[0], tag == HELD_OUT, row[1], row[2], tokens, row[3], row[4]

    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all whole texts: ``score`` by the mixture, ``base_score`` by add-one word counts.

    Needs ``doc_id`` and ``text``. The model learns from documents whose
    ``crc32(doc_id) % 7`` is not 2; of these, the ones with remainder 3 teach the
    weights. A null text has only the end word; a null ``doc_id`` is held out.
    Without any training document all words are unseen. An empty table gives no
    rows.
    """
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    tag = F.when(F.coalesce(remainder, F.lit(2)) == 2, HELD_OUT).when(remainder == 3, WEIGHING).otherwise(COUNTED)
    blocks = make_blocks(docs, "language_model_blocks", tag=tag)
    answers = stored(corpus_counts(blocks, part_count(blocks), _block_keys), "language_model_counts")

    def totals(rows):
        for (counts,) in rows:
            yield tuple(unpack(counts, np.int64).tolist())

    sums = map_rows(answers.where("block is null").select("counts"), totals, "types bigint, tokens bigint")
    vocabulary, tokens = (x or 0 for x in sums.agg(F.sum("types"), F.sum("tokens")).first())
    counted = blocks.where(F.col("tag") != HELD_OUT).agg(F.sum(F.size("doc_ids"))).first()[0] or 0

    weighing = blocks.where(F.col("tag") == WEIGHING)
    held_out = map_rows(with_answers(weighing, answers).select("sizes", "text", "answers"),
                        _held_out_table(counted, tokens), "bucket int, pair int, word int, n bigint")
    table = held_out.groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()  # bounded by the steps' number
    weights = learn_weights([tuple(r) for r in table], vocabulary)
    return map_rows(with_answers(blocks, answers).select("tag", "doc_ids", "sizes", "text", "answers"),
                    _score(weights, counted, tokens, vocabulary),
                    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                    "base_score double, score double")


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log10 probability under a language model of the corpus."""
    return score_documents(documents(spark, base_dir))
