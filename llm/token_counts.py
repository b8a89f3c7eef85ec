"""Token counts by byte-pair merging, without producing token identifiers.

A word starts as a linked list of its symbols.  A heap holds the adjacent pairs
that the vocabulary can merge; the pair of the lowest rank is merged until none is
left.  A word has as many tokens as symbols minus merges.  Words repeat a lot, so
each Python worker remembers the counts of a bounded number of them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from llm.memory import Remembered
from llm.text_arrays import small_batches
from spotcast.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
MAX_TOKENS = 2048
# Words in each half of a worker's memory.
REMEMBERED_WORDS = 250_000
# Characters that Python counts as white space but tokenizers don't.
_NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")


def merge_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges byte-pair encoding makes in ``symbols``."""
    following = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    symbols = [*symbols, ""]
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:-1]))
            if (rank := ranks.get(pair)) is not None]
    heapify(heap)
    merges = 0
    while heap:
        _, i, (left, right) = heappop(heap)
        j = following[i]
        if symbols[i] != left or symbols[j] != right:
            continue  # one of the two has been merged meanwhile
        merges += 1
        symbols[i], symbols[j] = left + right, ""
        following[i] = after = following[j]
        if after < len(before):
            before[after] = i
            if (rank := ranks.get(pair := (symbols[i], symbols[after]))) is not None:
                heappush(heap, (rank, i, pair))
        if before[i] >= 0 and (rank := ranks.get(pair := (symbols[before[i]], symbols[i]))) is not None:
            heappush(heap, (rank, before[i], pair))
    return merges


class TokenCounter:
    """Token counts of texts for a byte-pair vocabulary in the JSON format of ``tokenizers``.

    Normalisation and the split into words follow the vocabulary file.  Special
    tokens written in a text count as one token each.
    """

    def __init__(self, vocabulary: str) -> None:
        rules, model = Tokenizer.from_str(vocabulary), json.loads(vocabulary)
        self._normalise = rules.normalizer.normalize_str if rules.normalizer else str
        self._split = rules.pre_tokenizer.pre_tokenize_str
        self._known, merges = model["model"]["vocab"], model["model"]["merges"]
        self._ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self._end = model["model"].get("end_of_word_suffix") or ""
        special = sorted((t["content"] for t in model["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        words = [w for w, _ in self._split(self._normalise("a b"))]
        self._words = Remembered(self._word, REMEMBERED_WORDS)
        self._counts = Remembered(self._count, REMEMBERED_WORDS)
        self._spaces_matter = words != [w for x in "ab" for w, _ in self._split(self._normalise(x))]

    def _word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self._end
        symbols = [s for s in symbols if s in self._known]
        return len(symbols) - merge_count(symbols, self._ranks)

    def _count(self, text: str) -> int:
        parts = self._special.split(text) if self._special else [text]
        return len(parts) // 2 + sum(self._words[w] for part in parts[::2] if part
                                     for w, _ in self._split(self._normalise(part)))

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if self._spaces_matter:
            return self._count(text)
        words = text.split() if not any(c in text for c in _NOT_SPACE) else re.split(r"[^\S\x1c-\x1f]+", text)
        return sum(map(self._counts.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is the path of a vocabulary file, read once where the job is
    started.  Null and empty texts have no bytes and no tokens.  Repeated rows are
    counted one by one; other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text("utf-8"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shipped.value)
        for batch in small_batches(batches):
            tokens = [counter.count(t) if t else 0 for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return (sized.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of the whole documents table; the vocabulary defaults to one in ``$TOKENIZER_DIR``."""
    return token_counts(read_table(spark, base_dir, "documents"),
                        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
