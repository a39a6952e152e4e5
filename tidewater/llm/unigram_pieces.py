"""Subword pieces by streaming Viterbi: the best-scoring split of a text of any length in bounded memory.

The encoder reads a piece vocabulary with scores from a SentencePiece model and
keeps back-pointers for a window of the text. As soon as every path that can
still win runs through one boundary, the pieces before it are final and are
handed on. Paths mostly meet at the next word; within a long run without a
word's end they are followed back, every so often, to where they meet.

The scores of a merge-based (BPE) model are ranks of merges, which cannot be
added up like log-probabilities. There the split with the fewest pieces wins,
and ranks decide between equally short ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import documents, map_rows
from tidewater.llm.tokens import tokenizer_path

SPACE = "▁"  # how pieces write a space
_CACHED_CHARS, _CACHED_UNITS = 64, 500_000
# What a character outside the vocabulary costs beyond the worst piece; it is written as bytes.
_UNKNOWN_COST = 10
# What each piece costs under a model whose scores are ranks: more than the ranks of a long window add up to. Sums stay exact.
_PER_PIECE = 2.0**32


class PieceCodec:
    """Encode texts to piece ids and decode them again, with the scores of a SentencePiece model file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self._bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)]
        self._pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in set(ids) - set(special)}
        scores = [score for _, score in self._pieces.values()]
        self._by_rank = all(score == int(score) for score in scores)
        if self._by_rank:
            self._pieces = {piece: (i, score - _PER_PIECE) for piece, (i, score) in self._pieces.items()}
        # such a model reads every text as if a space stood before it
        self._leading_space = model.encode("a", out_type=str)[0].startswith(SPACE)
        self._texts = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in self._pieces.items()}
        self._texts |= {i: bytes([b]) for b, i in self._bytes.items()}
        self._longest = max(map(len, self._pieces))
        self._unknown = min(score for _, score in self._pieces.values()) - _UNKNOWN_COST
        # A tree of characters; each node holds the nodes below it and, where a piece ends, its score and ids.
        self._tree: dict[str, list] = {}
        for piece, (i, score) in self._pieces.items():
            below = self._tree
            for char in piece:
                node = below.setdefault(char, [{}, *(self._as_bytes(char) if below is self._tree else (0.0, None))])
                below = node[0]
            node[1:] = score, [i]
        # A word starts with a space, and no piece has a space after another character.
        self._spaces_lead = not any(SPACE in piece.lstrip(SPACE) for piece in self._pieces)
        # Neighbours that some piece holds together; between any others all paths meet.
        self._joined = {pair for piece in self._pieces for pair in zip(piece, piece[1:])}
        self._units: dict[str, list[int]] = {}

    def _as_bytes(self, char: str) -> tuple[float, list[int]]:
        """Score and ids of a character that is not a piece."""
        ids = [self._bytes[b] for b in char.replace(SPACE, " ").encode()]
        return self._unknown - self._by_rank * (len(ids) - 1) * _PER_PIECE, ids

    def stream(self, text: str) -> Iterator[list[int]]:
        """Yield ids of the best split, in order, each part as soon as no later text can change it.

        Of splits with equal scores the one whose last piece is shortest wins.
        """
        tree, longest = self._tree, self._longest
        reached = {0: (0.0, 0, [])}  # boundary -> best score, boundary before, ids between
        known = reached.get
        done = farthest = 0
        look = 2 * longest
        for start in range(len(text)):
            score, below, end = reached[start][0], tree, start
            for char in text[start:start + longest]:
                end += 1
                node = below.get(char)
                if node is None:
                    if below is not tree:
                        break
                    node = {}, *self._as_bytes(char)
                below, value, ids = node
                if ids:
                    value += score
                    held = known(end)
                    if held is None or value >= held[0]:
                        reached[end] = value, start, ids
                        if end > farthest:
                            farthest = end
                if not below:
                    break
            if farthest == start + 1:  # all surviving paths meet at the next boundary
                yield self._path(reached, done, farthest)
                reached.clear()
                reached[farthest] = 0.0, farthest, []
                done, look = farthest, farthest + 2 * longest
            elif start >= look:
                met = self._meeting(reached, [end for end in reached if end > start])
                if met > done:
                    yield self._path(reached, done, met)
                    for end in [end for end in reached if end < met]:
                        del reached[end]
                    done = met
                look = start + 2 * longest

    @staticmethod
    def _meeting(reached: dict, ends) -> int:
        """The last boundary that the paths to all ``ends`` run through."""
        ends = set(ends)
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(reached[last][1])
        return ends.pop()

    @staticmethod
    def _path(reached: dict, start: int, end: int) -> list[int]:
        parts = []
        while end > start:
            _, end, ids = reached[end]
            parts.append(ids)
        return [i for ids in reversed(parts) for i in ids]

    def _encode_unit(self, unit: str) -> list[int]:
        if len(unit) > _CACHED_CHARS:
            return [i for part in self.stream(unit) for i in part]
        ids = self._units.get(unit)
        if ids is None:
            whole = self._pieces.get(unit) if self._by_rank else None
            cuts = [] if whole else [n for n, pair in enumerate(zip(unit, unit[1:]), 1) if pair not in self._joined]
            if whole:  # no split has fewer pieces
                ids = [whole[0]]
            elif cuts:
                ids = [i for s, e in zip([0, *cuts], [*cuts, len(unit)]) for i in self._encode_unit(unit[s:e])]
            else:
                ids = [i for part in self.stream(unit) for i in part]
            if len(self._units) >= _CACHED_UNITS:
                self._units.clear()
            self._units[unit] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; words that occurred before come from a bounded cache."""
        escaped = SPACE * (self._leading_space and text != "") + text.replace(" ", SPACE)
        if not self._spaces_lead or SPACE in text or SPACE * 2 in escaped:
            return [i for part in self.stream(escaped) for i in part]
        first, *rest = escaped.split(SPACE)
        out, known = list(self._encode_unit(first)), self._units
        for word in rest:
            unit = SPACE + word
            out += known.get(unit) or self._encode_unit(unit)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` encode."""
        text = b"".join(map(self._texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self._leading_space else text


@lru_cache(maxsize=1)
def worker_codec(path: str) -> PieceCodec:
    """The codec of this Python process: tasks that follow each other in a worker share its cache."""
    return PieceCodec(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``doc_id, n_pieces, ids, ids_crc32`` (of the ids as little-endian
    32-bit integers) and ``restored``, whether decoding gives the text back.
    The piece sign for a space, if a text holds it, is read as a space, so such
    a text is not restored. Null and empty texts have no pieces. Needs
    ``doc_id`` and ``text``; an empty table gives no rows.
    """
    def run(rows):
        codec = worker_codec(model)
        for doc_id, text in rows:
            ids = codec.encode(text)
            yield doc_id, len(ids), ids, zlib.crc32(np.array(ids, "<u4")), codec.decode(ids) == text

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_rows(rows, run, "doc_id bigint, n_pieces bigint, ids array<int>, ids_crc32 bigint, restored boolean",
                    per_batch=500)


def document_pieces(spark: SparkSession, base_dir: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Every document as subword pieces."""
    return encode_documents(documents(spark, base_dir), tokenizer_path(model))
