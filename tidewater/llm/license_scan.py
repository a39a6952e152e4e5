"""Licence scan: ordered signature rules over whole documents.

A text is reduced to its words. Each rule has a keyword, and its pattern runs
only on texts that hold the keyword. Detections may overlap: one that lies
inside a detection of a more important rule is suppressed, so that "apache
license version 2 0" is not also reported as "apache license".
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from importlib import resources
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import documents, map_rows, utf8

# Bytes that belong to words: digits, letters (as lower case) and everything outside ASCII.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# How sure a detection of each priority is.
CONFIDENCE = (0.6, 1.0, 0.95, 0.9, 0.7, 0.3)


class Rule(NamedTuple):
    """A signature; ``priority`` 0 marks required phrases, which nothing suppresses."""

    priority: int
    label: str
    keyword: re.Pattern | bytes
    pattern: re.Pattern


class Detection(NamedTuple):
    """A label at a half-open range of words."""

    label: str
    first: int
    end: int
    priority: int


def load_rules(text: str | None = None) -> list[Rule]:
    """Rules from lines ``priority|label|keyword|pattern``, by default those shipped with the package."""
    text = text or resources.files(__package__).joinpath("license_rules.txt").read_text()
    rules = []
    for line in text.splitlines():
        if line and not line.startswith("#"):
            priority, label, keyword, pattern = line.split("|", 3)
            gate = keyword.encode() if re.fullmatch(r"[\w ]+", keyword) else re.compile(keyword.encode())
            rules.append(Rule(int(priority), label, gate, re.compile(rb"(?<= )(?:%b)(?= )" % pattern.encode())))
    return sorted(rules, key=lambda r: r.priority)


def words_of(text: bytes) -> tuple[bytes, int]:
    """The words of a UTF-8 text, each with a space before and after it, and their number."""
    words = text.translate(_WORDS).split()
    return b" " + b" ".join(words) + b" ", len(words)


def detect(words: bytes, rules: list[Rule]) -> list[Detection]:
    """All detections that no more important one contains, the required phrases first."""
    present: dict = {}
    found: list[tuple[int, int, int, str]] = []  # priority, start, end, label
    for rule in rules:
        if rule.keyword not in present:
            present[rule.keyword] = (rule.keyword in words if isinstance(rule.keyword, bytes)
                                     else rule.keyword.search(words) is not None)
        if present[rule.keyword]:
            found += [(rule.priority, *m.span(), rule.label) for m in rule.pattern.finditer(words)]
    if not found:
        return []
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    kept, outer = [], []  # outer: accepted ranges that none contains, so both their ends rise
    for priority, start, end, label in found:
        if priority:
            at = bisect_right(outer, (start, np.inf))
            if at and outer[at - 1][1] >= end:
                continue
            while at < len(outer) and outer[at][1] <= end:
                del outer[at]
            insort(outer, (start, end))
        first, after = np.searchsorted(spaces, (start, end)).tolist()
        kept.append(Detection(label, first - 1, after, priority))
    return kept


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per document with its licence detections.

    Columns: ``doc_id, n_words``; ``n_base, first_word, last_word, base_labels``
    for the required phrases (count, smallest and largest start, labels);
    ``labels`` of all detections; ``score``, how sure the best one is; and
    ``detections`` as ranges of words. Labels are distinct, sorted and joined by
    commas. Null and wordless texts have no detections, score 0 and null
    positions. Needs ``doc_id`` and ``text``; an empty table gives no rows.
    """
    rules = rules or load_rules()

    def run(rows):
        for doc_id, text in rows:
            words, n_words = words_of(text)
            found = detect(words, rules)
            base = [d for d in found if d.priority == 0]
            labels = [",".join(sorted({d.label for d in part})) for part in (base, found)]
            yield (doc_id, n_words, len(base), min((d.first for d in base), default=None),
                   max((d.first for d in base), default=None), *labels,
                   max((CONFIDENCE[d.priority] for d in found), default=0.0),
                   [{"label": d.label, "first_word": d.first, "end_word": d.end} for d in found])

    return map_rows(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), utf8().alias("text")), run,
                    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                    "base_labels string, labels string, score double, "
                    "detections array<struct<label: string, first_word: bigint, end_word: bigint>>")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence detections of every document."""
    return scan_licenses(documents(spark, base_dir))
