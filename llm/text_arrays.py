"""Words of many texts at once, as numpy arrays over Arrow string columns.

Tasks that look at every word of a corpus spend their time in per-word Python
objects.  These helpers work on the UTF-8 bytes of a whole Arrow column instead:
word borders, word hashes and shingle hashes come out as flat arrays, with the
number of words of each text beside them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SEPARATORS = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
# Bytes handled in one step, which bounds temporary arrays; longer texts take several steps.
STEP_BYTES = 1 << 20
# Text in one batch of rows, which bounds what a task holds beside its input.
BATCH_BYTES = 4 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_EXACT = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT[LOWER]


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of ``text``; a longer text comes alone."""
    for batch in batches:
        ends = text_bytes(batch["text"])[1]
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def steps(data: np.ndarray, offsets: np.ndarray, step: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``step`` bytes that end at a text's end or behind a separator."""
    start, size = 0, len(data)
    while start < size:
        end = min(start + step, size)
        if end < size:
            border = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            if border <= start:
                while end < size and _IS_WORD[data[end - 1]]:
                    end += 1
                following = int(offsets[np.searchsorted(offsets, start, side="right")])
                border = min(end, following)
            end = border
        yield start, end
        start = end


def word_borders(data: np.ndarray, offsets: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of one step begin and end, counted from ``start``."""
    inside = _IS_WORD[data[start:end]]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, end)] - start
    first[borders] |= inside[borders]
    last = np.empty(len(inside), bool)
    last[:-1] = inside[:-1] & (~inside[1:] | first[1:])
    last[-1] = inside[-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and each text's first position among them.

    The second array has one entry more than the column; text ``i`` owns the
    words from entry ``i`` up to entry ``i + 1``.  With ``lower``, A-Z count as a-z.
    """
    data, offsets = text_bytes(column)
    hashes, begins = [], []
    for start, end in steps(data, offsets):
        first, last = word_borders(data, offsets, start, end)
        if not len(first):
            continue
        part = data[start:end]
        size = 1 << max(20, (end - start).bit_length())
        values = (_FOLDED if lower else _EXACT)[part]
        values *= _powers(int(_BASE), size)[:len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _powers(int(_BASE_INVERSE), size)[first]))
        begins.append(first + start)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def shingle_hashes(words: np.ndarray, limits: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, with each text's first position among them.

    A text of fewer words has one shingle, its whole word sequence; a text without
    words has none.
    """
    counts = np.diff(limits)
    rolled = np.zeros(len(words), np.uint64)
    full = max(0, len(words) - width + 1)
    for k in range(width):
        rolled[:full] += words[k:k + full]
        rolled[:full] *= _BASE
    keep = np.ones(len(words), bool)
    for k in range(1, width):
        keep[limits[1:][counts >= k] - k] = False
    for i in np.flatnonzero((counts < width) & (counts > 0)):
        value = np.full(1, counts[i], np.uint64)
        for w in words[limits[i]:limits[i + 1]]:
            value = (value ^ w) * _BASE
        rolled[limits[i]], keep[limits[i]] = value[0], True
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return mix(rolled[keep]), np.concatenate([[0], np.cumsum(sizes)])


def distinct_per_text(hashes: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted, without repeats."""
    hashes = hashes.copy()
    for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
        if b - a > 1:
            hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[limits[:-1][np.diff(limits) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return hashes[keep], kept[limits]


def gram_buckets(data: np.ndarray, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Buckets of the byte n-grams that begin at every byte, one row per size in ``sizes``.

    A-Z count as a-z and all separators as one.  Only the first and last byte of an
    n-gram may be a separator, so n-grams stay in a word and mark its borders; all
    others, and those beyond the end, have bucket 0.
    """
    plain = np.where(_IS_WORD[data], LOWER[data], 32).astype(np.uint64)
    border = plain == 32
    out = np.zeros((len(sizes), len(data)), np.int32)
    packed, inside = plain.copy(), np.ones(len(data), bool)
    for n in range(2, max(sizes) + 1):
        reach = len(data) - n + 1
        if reach <= 0:
            break
        if n > 2:
            inside[:reach] &= ~border[n - 2:n - 2 + reach]
        packed[:reach] = (packed[:reach] << np.uint64(8)) | plain[n - 1:]
        if n in sizes:
            hashed = (packed[:reach] + np.uint64(n)) * _BASE
            hashed ^= hashed >> np.uint64(32)
            buckets = ((hashed * _BASE) >> np.uint64(64 - bits)).astype(np.int32)
            out[sizes.index(n), :reach] = np.where(inside[:reach], np.maximum(buckets, 1), 0)
    return out


def text_grams(column: pa.Array, sizes: tuple[int, ...], bits: int, step: int = STEP_BYTES) -> Iterator[tuple[int, np.ndarray]]:
    """N-gram buckets of a string column in steps: the text's number and its buckets, 0 included.

    Every text is framed by separators; a long text comes in several steps, which cut no n-gram.
    """
    data, offsets = text_bytes(column)
    edge = np.full(1, 32, np.uint8)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        framed = np.concatenate([edge, data[a:b], edge])
        for start in range(0, len(framed) if b > a else 0, step):
            part = framed[start:start + step + max(sizes) - 1]
            yield i, gram_buckets(part, sizes, bits)[:, :step]
