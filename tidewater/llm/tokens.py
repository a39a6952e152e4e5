"""Exact ids of BPE tokenizer files, merged by a faster engine where that gives the same result.

The ``tokenizers`` library defines the ids. It spends about a thousand CPU
seconds on a gigabyte of text, most of them outside the merging itself.
``tiktoken`` merges the same vocabulary several times faster once it knows the
rank of each token's bytes. :class:`FastEncoder` builds these ranks from the
tokenizer file and leaves to the library whatever its engine does not cover:
unusual characters, special-token strings and unknown kinds of tokenizer.

Ids are kept as packed little-endian 32-bit integers, ready for a checksum or
an Arrow list column.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

# The environment variable that names the folder of tokenizer files.
TOKENIZER_DIR = "TOKENIZER_DIR"

# A space between two white-space characters: the only cut at a space that changes a split.
_AMBIGUOUS = re.compile(r"\s \s")
# Printable ASCII, the line feed and the letters of Latin-1: the characters that the fast engine takes.
_LETTERS = "À-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"[\n\x20-\x7e{_LETTERS}]*\Z")
# The fast engine's pattern search fails on white space of about a million characters.
_LONG_SPACE = re.compile(r"\s{1000}")
# The libraries' split patterns, the first one restricted to these characters in lower case.
_CONTRACTIONS = r"'s|'t|'re|'ve|'m|'ll|'d"
_WORD_END_PIECES = re.compile(_CONTRACTIONS + rf"|[a-z{_LETTERS}]+|[0-9]|[^\sa-z0-9{_LETTERS}]+")
_BYTE_PIECES = _CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORD_END = "</w>"
# Byte-level vocabularies write printable bytes as themselves and number the others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_CHAR_BYTES = {chr(b): b for b in _PRINTABLE} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


def _merge_engine(vocabulary: dict[str, int], pieces: str, word_ends: bool):
    """A ``tiktoken`` encoding of a byte-level vocabulary, whose ids are in merge order.

    Vocabularies with word ends never hold white space, so a space stands for
    the end of a word.
    """
    import tiktoken

    ranks = {}
    for token, i in vocabulary.items():
        ends = word_ends and token.endswith(_WORD_END) and token != _WORD_END
        raw = bytes(_CHAR_BYTES[c] for c in (token[:-len(_WORD_END)] if ends else token))
        if not (ends and raw == b" "):
            ranks[raw + b" " * ends] = i
    return tiktoken.Encoding("merges", pat_str=pieces, mergeable_ranks=ranks, special_tokens={})


class FastEncoder:
    """Encodes texts to packed ids exactly as ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``bound`` limits the entries, and so the memory, of the word cache that
    serves texts with characters the fast engine does not take.
    """

    def __init__(self, path: str, bound: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._specials = [t["content"] for t in spec.get("added_tokens", [])]
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in self._specials}
        normalizer, splitter = spec.get("normalizer"), spec.get("pre_tokenizer") or {}
        self._engine, self._word_ends = None, False
        if "Lowercase" in json.dumps(normalizer) and spec["model"].get("end_of_word_suffix") == _WORD_END:
            self._engine, self._word_ends = _merge_engine(vocabulary, "[^ ]+ ", True), True
        elif normalizer is None and splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space"):
            self._engine = _merge_engine(vocabulary, _BYTE_PIECES, False)
        self._words: dict[str, bytes] = {}
        self._bound = bound

    def _encode(self, text: str) -> bytes:
        if self._engine is None or not _PLAIN.match(text):
            return self._by_library(text)
        if self._word_ends:
            words = " ".join([*_WORD_END_PIECES.findall(text.lower()), ""])
            return array("I", self._engine.encode_ordinary(words)).tobytes()
        if _LONG_SPACE.search(text):
            return self._by_library(text)
        return array("I", self._engine.encode_ordinary(text)).tobytes()

    def _by_library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            if len(self._words) >= self._bound:
                self._words.clear()
            ids = self._words[word] = self._encode(word)
        return ids

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; a null text is empty."""
        if not text:
            return b""
        if any(s in text for s in self._specials):
            return self._by_library(text)
        if _PLAIN.match(text) or _AMBIGUOUS.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._word(first) + b"".join([self._word(" " + word) for word in rest])


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> FastEncoder:
    """The encoder of this Python process: tasks that follow each other in a worker share it."""
    return FastEncoder(path)
