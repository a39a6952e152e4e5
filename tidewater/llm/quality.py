"""Quality scores of documents by histogram gradient-boosted trees over text statistics.

Trees have one depth and are stored as flat arrays, so that a batch of
documents walks all trees by array indexing.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import documents, map_batches, stored, utf8
from tidewater.sources.tables import read_table

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_UPPER, _DIGITS, _SPACE = bytes(range(65, 91)), b"0123456789", b" \t\n\x0b\x0c\r"
_SENTENCE, _OTHER = b".,;:!?'\"()-", bytes(set(range(33, 127)) - set(_LETTERS) - set(_DIGITS) - set(b".,;:!?'\"()-"))
FEATURES = ("bytes", "words", "word_length", "letters", "upper", "digits", "spaces", "sentence_marks", "other_marks",
            "distinct_words", "top_word", "longest_word", "lines", "distinct_lines", "line_words", "closed_lines",
            "wordless", "short_words", "capitalised", "pairs_again", "non_ascii", "controls")


def statistics(text: bytes) -> tuple[float, ...]:
    """The :data:`FEATURES` of a UTF-8 text; all are defined for an empty one."""
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = Counter(words)
    share = lambda chars: (len(text) - len(text.translate(None, chars))) / size
    return (np.log1p(len(text)), np.log1p(len(words)), (len(text) - len(words)) / n, share(_LETTERS), share(_UPPER),
            share(_DIGITS), share(_SPACE), share(_SENTENCE), share(_OTHER), len(counts) / n,
            max(counts.values(), default=0) / n, max(map(len, counts), default=0), np.log1p(len(lines)),
            len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)),
            sum(line.rstrip()[-1:] in b".!?\"'" for line in lines) / max(1, len(lines)),
            sum(c for w, c in counts.items() if not w.translate(None, _LETTERS) != w) / n,
            sum(c for w, c in counts.items() if len(w) < 4) / n, sum(c for w, c in counts.items() if w[:1].isupper()) / n,
            1 - len(set(zip(words, words[1:]))) / max(1, len(words) - 1) if len(words) > 1 else 0.0,
            share(bytes(range(128, 256))), share(bytes(set(range(32)) - set(_SPACE))))


class BoostedTrees:
    """Binary classifier: ``trees`` complete trees of ``depth`` levels, fitted to the logistic loss."""

    def __init__(self, depth: int = 4, trees: int = 80, rate: float = 0.15, bins: int = 64, smoothing: float = 2.0):
        self.depth, self.rate, self.bins, self.smoothing = depth, rate, bins, smoothing
        inner = (1 << depth) - 1
        self.feature = np.zeros((trees, inner), np.int64)
        self.threshold = np.full((trees, inner), np.inf)
        self.leaf = np.zeros((trees, inner + 1))
        self.start = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit to rows ``x`` with labels 0 and 1; without both labels the score is their share."""
        share = (y.sum() + 1) / (len(y) + 2)
        self.start = np.log(share / (1 - share))
        if len(np.unique(y)) < 2:
            return self
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
        raw = np.full(len(y), self.start)
        for tree in range(len(self.leaf)):
            p = 1 / (1 + np.exp(-raw))
            raw += self._grow(tree, binned, cuts, y - p, p * (1 - p))
        return self

    def _grow(self, tree: int, binned: np.ndarray, cuts: list, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
        node = np.zeros(len(slope), np.int64)
        for level in range(self.depth):
            width, first = 1 << level, (1 << level) - 1
            best = np.full(width, 1e-6)
            for f, column in enumerate(binned):
                cell = node * self.bins + column
                g, h = (np.bincount(cell, v, width * self.bins).reshape(width, -1).cumsum(axis=1) for v in (slope, curve))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = (g * g / (h + self.smoothing) + (all_g - g) ** 2 / (all_h - h + self.smoothing)
                        - all_g ** 2 / (all_h + self.smoothing))[:, :len(cuts[f])]
                for i in np.flatnonzero(gain.max(axis=1) > best):
                    best[i] = gain[i].max()
                    self.feature[tree, first + i], self.threshold[tree, first + i] = f, cuts[f][gain[i].argmax()]
            split = first + node
            edge = np.array([np.searchsorted(cuts[f], t) if np.isfinite(t) else self.bins
                             for f, t in zip(self.feature[tree, first:first + width], self.threshold[tree, first:first + width])])
            node = 2 * node + (binned[self.feature[tree, split], np.arange(len(node))] > edge[node])
        g, h = (np.bincount(node, v, self.leaf.shape[1]) for v in (slope, curve))
        self.leaf[tree] = self.rate * g / (h + self.smoothing)
        return self.leaf[tree, node]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        node = np.zeros((len(self.leaf), len(x)), np.int64)
        trees, rows = np.arange(len(self.leaf))[:, None], np.arange(len(x))
        for level in range(self.depth):
            at = (1 << level) - 1 + node
            node = 2 * node + (x[rows, self.feature[trees, at]] > self.threshold[trees, at])
        return 1 / (1 + np.exp(-self.start - self.leaf[trees, node].sum(axis=0)))


def _remainder(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> BoostedTrees:
    """Fit the classifier to labelled documents whose ``crc32(doc_id) % 3`` is not 1.

    ``sample`` bounds the training rows, chosen by a hash of their id; only
    their statistics reach the driver.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & (_remainder() != 1)).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["quality"], pa.array([statistics(t.as_py()) for t in b["text"]],
                                                                     pa.list_(pa.float64()))], names=["quality", "x"])

    # at most ``sample`` rows, so the texts stay where they are
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), utf8().alias("text"))
    fitted = map_batches(rows, run, "quality int, x array<double>").collect()
    x = np.array([r["x"] for r in fitted]).reshape(-1, len(FEATURES))
    return BoostedTrees().fit(x, np.array([r["quality"] for r in fitted], float))


def score_quality(docs: DataFrame, model: BoostedTrees, name: str = "quality_score") -> DataFrame:
    """``docs`` with a score between 0 and 1 in the new column ``name``.

    A null text counts as empty; nothing but the text is read. Repeated rows
    get the same score; an empty table gives no rows.
    """
    def run(batches):
        for b in batches:
            x = np.array([statistics((t.as_py() or "").encode()) for t in b["text"]]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(model.predict(x))], names=[*b.schema.names, name])

    ddl = ", ".join(f"`{column}` {kind}" for column, kind in docs.dtypes)
    return map_batches(docs, run, f"{ddl}, `{name}` double")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score and predicted label, with the rows that the model never learned from marked."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    model = train(docs, read_table(spark, base_dir, "labels"))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (_remainder() == 1).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
