"""Vectorised word hashing over Arrow text columns.

The word-based operators (near-duplicates, benchmark overlap) need every word of every
text as a number. This module finds words by byte class and hashes them with numpy over
whole Arrow batches, so no Python object is made per word. Words are compared by 64-bit
hashes throughout; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words end at ASCII white space: space and the controls from tab to carriage return.
SPACED_WORDS = np.ones(256, dtype=bool)
SPACED_WORDS[[0x20, *range(0x09, 0x0E)]] = False

# Words are runs of ASCII letters, digits and anything outside ASCII.
LETTER_WORDS = np.zeros(256, dtype=bool)
LETTER_WORDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BYTE_CODES = np.random.default_rng(20_240_501).integers(1, 2**64, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_CHUNK = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64, doubling the filled part each step."""
    out = np.ones(count, dtype=np.uint64)
    filled = 1
    while filled < count:
        step = np.uint64(pow(base, filled, 2**64))
        more = min(filled, count - filled)
        out[filled:filled + more] = out[:more] * step
        filled += more
    return out


_UP = _powers(_BASE, _CHUNK)
_DOWN = _powers(pow(_BASE, -1, 2**64), _CHUNK)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that any subset of bits can be used."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of at most ``max_bytes`` of text (single rows may exceed it)."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0))
    groups = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
    for low, high in zip(edges, edges[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def hash_words(texts: pa.Array, word_bytes: np.ndarray = SPACED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words of all texts: (hashes, offsets).

    Text ``i`` has the words ``hashes[offsets[i]:offsets[i + 1]]``, in order. A NULL text
    has none. ``word_bytes`` says for each UTF-8 byte whether it belongs to a word.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or edges[-1] == edges[0]:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    inside = word_bytes[data]
    first = np.ones(len(data) + 1, dtype=bool)  # a word may start here: nothing of it before
    first[1:-1] = ~inside[:-1]
    first[edges] = True
    starts = np.flatnonzero(inside & first[:-1])
    ends = np.flatnonzero(inside & (first[1:] | np.append(~inside[1:], True))) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    low = 0
    while low < len(starts):
        begin = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, begin + _CHUNK, side="right")))
        size = int(ends[high - 1] - begin)
        up, down = (_UP, _DOWN) if size <= _CHUNK else (
            _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data[begin:begin + size]] * up[:size], out=sums[1:])
        at = starts[low:high] - begin
        hashes[low:high] = (sums[ends[low:high] - begin] - sums[at]) * down[at]
        low = high
    return mix(hashes), np.searchsorted(starts, edges).astype(np.int64)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive values; entry ``i`` covers ``i .. i + size - 1``.

    Runs over a text boundary are included; callers skip them by position.
    """
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + count]
    return mix(total)


def shingle_set(hashes: np.ndarray, grams: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles, sorted, of one text with words ``hashes``.

    ``grams`` are the run hashes that start in the text. A text of fewer than ``size``
    words has its whole sequence as its one shingle; one without words has none.
    """
    if len(hashes) >= size:
        return np.unique(grams[:len(hashes) - size + 1])
    return gram_hashes(hashes, len(hashes)) if len(hashes) else np.empty(0, dtype=np.uint64)


class RunHashes:
    """Hashes of any runs of consecutive words, each in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        size = len(hashes) + 1
        self.up, self.down = (_UP, _DOWN) if size <= _CHUNK else (
            _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size))
        self.terms = hashes * self.up[:len(hashes)]
        self.sums = np.append(np.zeros(1, dtype=np.uint64), np.cumsum(self.terms, dtype=np.uint64))

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Hash the words ``low .. high - 1`` of each pair; equal words have equal hashes anywhere."""
        return mix((self.sums[high] - self.sums[low]) * self.down[low] + (high - low).astype(np.uint64))

    def without(self, low: np.ndarray, high: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The hash that ``low .. high - 1`` would have without the word ``at``."""
        after = (self.sums[high] - self.sums[at + 1]) * np.uint64(pow(_BASE, -1, 2**64))
        return mix((self.sums[at] - self.sums[low] + after) * self.down[low] + (high - low - 1).astype(np.uint64))
