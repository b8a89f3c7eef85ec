"""SentencePiece encoding and decoding, driven by an Aho-Corasick automaton.

The automaton reports, in one pass over a text, every piece that ends at each
character.  The best segmentation up to that character extends the best one up to
the piece's start, as in Viterbi's algorithm.  What "best" means depends on the
model:

* unigram models: the highest sum of piece scores;
* byte-pair models: the segmentation that merging would produce.  Merging leaves
  a piece behind another exactly if it also leaves just these two when it is given
  only their text, so a piece may extend a segmentation if it passes this test with
  the segmentation's last piece.  One piece per position does.

No piece reaches across the start of a run of spaces, or from letters into punctuation
if the model keeps them apart, so texts are encoded word by word, and each Python
worker remembers a bounded number of words.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import sentencepiece_model_pb2

from llm.memory import Remembered
from llm.text_arrays import small_batches
from spotcast.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
# Words, and neighbouring pieces, in each half of a worker's memory.
REMEMBERED_WORDS, REMEMBERED_NEIGHBOURS = 200_000, 100_000
# Longer words are encoded anew each time, so that the memory stays small.
LONGEST_REMEMBERED = 40
SPACE = "▁"
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE, _UNIGRAM, _BPE = 1, 2, 4, 6, 1, 2
# How far an unknown character scores below the lowest piece in unigram models.
_UNKNOWN_PENALTY = 10.0


class PieceCoder:
    """Encodes texts to piece identifiers and back, for a serialised SentencePiece model.

    Supports unigram and byte-pair models with identity normalisation.
    """

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        kind = proto.trainer_spec.model_type
        if kind not in (_UNIGRAM, _BPE) or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only unigram and byte-pair models with identity normalisation are supported")
        self.pieces = [p.piece for p in proto.pieces]
        self._scores = [p.score for p in proto.pieces]
        self._merging = kind == _BPE
        self._prefix = SPACE if rules.add_dummy_prefix else ""
        self._ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (_NORMAL, _USER_DEFINED)}
        if any(p.type == _USER_DEFINED for p in proto.pieces) or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self._ids):
            raise ValueError("pieces that the user defined or that span several words are not supported")
        self._bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self._is_byte = np.isin(np.arange(len(self.pieces)), list(self._bytes.values()))
        self._encoded = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else p.piece.encode() for p in proto.pieces]
        self._unknown = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        self._floor = min(self._scores[i] for i in self._ids.values()) - _UNKNOWN_PENALTY
        self._inside = {pair for p in self._ids for pair in zip(p, p[1:])}
        self._split = re.compile(f"{SPACE}*(?:{self._runs()}[^{SPACE}]{'' if self._bytes else '+'})|{SPACE}+").findall
        self._words = Remembered(self._word, REMEMBERED_WORDS)
        self._neighbours = Remembered(self._may_follow, REMEMBERED_NEIGHBOURS)
        self._made = Remembered(self._merges, len(self.pieces))
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            self._automaton.add_word(piece, (i, len(piece)))
        self._automaton.make_automaton()

    def _runs(self) -> str:
        """Regular expressions for runs of characters that pieces join, such as letters, each followed by ``|``.

        No piece reaches from one run into another, so that "word" and "word," need not both be remembered.
        Without pieces for single bytes a run of unknown characters is one piece, and words stay whole.
        """
        joined: dict[str, set[str]] = {}
        for pair in self._inside if self._bytes else ():
            if SPACE not in pair:
                both = set().union(*[joined.get(c, {c}) for c in pair])
                joined.update(dict.fromkeys(both, both))
        groups = {min(group): group for group in joined.values()}
        return "".join(f"[{''.join(map(re.escape, sorted(group)))}]+|" for group in sorted(groups.values(), key=len, reverse=True))

    def _merges(self, piece: int) -> list[tuple[float, str, str]]:
        """How merging makes a piece from its characters; empty if it makes something else of them.

        One entry per state: the score of the merge that follows, and the first and the last part.
        """
        parts, states = list(self.pieces[piece]), []
        while len(parts) > 1:
            scores = [-np.inf if (i := self._ids.get(a + b)) is None else self._scores[i]
                      for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                return []
            states.append((best, parts[0], parts[-1]))
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*states, (-np.inf, parts[0], parts[0])]

    def _may_follow(self, pair: int) -> bool:
        """Whether merging keeps a piece behind another (-1: behind nothing), for both in one number.

        Both are made side by side, the merge of the higher score first, unless one across their border comes before.
        """
        left, right = divmod(pair, len(self.pieces))
        behind = self._made[right]
        if left < 0 or not behind:
            return bool(behind)
        before = self._made[left]
        if not before:
            return False
        i = j = 0
        while True:
            (left_score, _, last), (right_score, first, _) = before[i], behind[j]
            across = self._ids.get(last + first)
            if across is not None and self._scores[across] > left_score and self._scores[across] >= right_score:
                return False
            if left_score >= right_score:
                if left_score == -np.inf:
                    return True
                i += 1
            else:
                j += 1

    def _best_merged(self, word: str, last: list[int], start: list[int]) -> None:
        neighbours, count = self._neighbours, len(self.pieces)
        for end, (piece, length) in self._automaton.iter(word):
            end += 1
            if last[end] < 0 and neighbours[last[end - length] * count + piece]:
                last[end] = piece
                start[end] = end - length

    def _best_scored(self, word: str, last: list[int], start: list[int]) -> None:
        best = [0.0] + [-np.inf] * len(word)
        ends = self._automaton.iter(word)
        found = next(ends, None)
        for end in range(1, len(word) + 1):
            if word[end - 1] not in self._ids:
                best[end] = best[end - 1] + self._floor
            while found and found[0] + 1 == end:
                piece, length = found[1]
                if (score := best[end - length] + self._scores[piece]) > best[end]:
                    best[end], last[end], start[end] = score, piece, end - length
                found = next(ends, None)

    def _segment(self, word: str) -> list[int]:
        """Identifiers of the best segmentation of one word."""
        size = len(word)
        last, start = [-1] * (size + 1), list(range(-1, size))
        (self._best_merged if self._merging else self._best_scored)(word, last, start)
        out: list[int] = []
        while size > 0:
            if last[size] >= 0:
                out.append(last[size])
            elif self._bytes:
                out += [self._bytes[b] for b in reversed(word[size - 1].encode())]
            elif not (out and out[-1] == self._unknown):
                out.append(self._unknown)
            size = start[size]
        return out[::-1]

    def _word(self, word: str) -> bytes:
        """Identifiers of one word, encoded in parts where no piece holds two neighbouring characters."""
        # One byte per neighbouring pair of characters, 0 where no piece holds both.
        held = bytes(map(self._inside.__contains__, zip(word, word[1:]))) if self._bytes else b""
        if 0 not in held:
            return array("i", self._segment(word)).tobytes()
        ends = list(accumulate(len(run) + 1 for run in held.split(b"\0")))
        return b"".join([self._remembered(word[a:b]) for a, b in zip([0, *ends], ends)])

    def _remembered(self, word: str) -> bytes:
        return self._words[word] if len(word) <= LONGEST_REMEMBERED else self._word(word)

    def encode(self, text: str) -> np.ndarray:
        """Piece identifiers of a text; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        words = self._split(self._prefix + text.replace(" ", SPACE))
        known = self._words.__getitem__ if max(map(len, words)) <= LONGEST_REMEMBERED else self._remembered
        return np.frombuffer(b"".join(map(known, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece identifiers; the space put before every text is taken off."""
        ids = np.asarray(ids, np.int32)
        if self._is_byte[ids].any():
            text = b"".join(map(self._encoded.__getitem__, ids.tolist())).decode("utf-8", "replace")
        else:
            text = "".join(map(self.pieces.__getitem__, ids.tolist()))
        return text.removeprefix(self._prefix).replace(SPACE, " ")


@lru_cache(maxsize=1)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces`` and ``restored`` of every row of ``docs`` (``doc_id``, ``text``).

    ``model`` is the path of a model file, read once where the job is started.
    ``restored`` tells whether decoding gives the text back, which fails only for
    texts that hold the space symbol itself.  Null and empty texts have no pieces.
    Repeated rows are encoded one by one; other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shipped.value)
        for batch in small_batches(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids = [coder.encode(t) for t in texts]
            restored = [coder.decode(i) == t for i, t in zip(ids, texts)]
            sizes = np.array([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()),
                                             pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, pa.array(sizes[1:]), pa.array(restored)],
                                             names=["doc_id", "piece_ids", "n_pieces", "restored"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id bigint, piece_ids array<int>, n_pieces bigint, restored boolean")


def document_pieces(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Piece identifiers of the whole documents table; the model defaults to one in ``$TOKENIZER_DIR``."""
    return encode_documents(read_table(spark, base_dir, "documents"),
                            model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
