"""Vectorised word splitting and hashing of Arrow text columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Those six bytes never occur inside a
multi-byte UTF-8 sequence, so words are found on the raw bytes of a whole
Arrow batch at once, without a Python loop over texts.

Hashes are polynomials over random 64-bit values per byte, taken modulo 2**64.
They depend on the content alone: equal words have equal hashes in every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTES = b" \t\n\x0b\x0c\r"

_rng = np.random.default_rng(20240607)
_BYTE_VALUES = _rng.integers(1, 2**64, size=(2, 256), dtype=np.uint64)
_BASES = _rng.integers(1, 2**64, size=2, dtype=np.uint64) | np.uint64(5)
_WINDOW_BASES = _rng.integers(1, 2**64, size=2, dtype=np.uint64) | np.uint64(5)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), np.uint64(base), dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def inverse(base: int) -> int:
    """The inverse of an odd base modulo 2**64."""
    return pow(int(base), -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the n + 1 offsets of the texts in it; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


@dataclass
class Words:
    """Words of a batch of texts, in order: byte spans, and the n + 1 word offsets of the texts."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, lower: bool = False, which: int = 0) -> np.ndarray:
        """A 64-bit hash per word; lower folds A-Z to a-z first."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        values = _BYTE_VALUES[which].copy()
        if lower:
            values[65:91] = values[97:123]
        base = int(_BASES[which])
        sums = np.zeros(len(self.raw) + 1, np.uint64)
        np.cumsum(values[self.raw] * powers(base, len(self.raw)), out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * powers(inverse(base), len(self.raw))[self.starts])


def split_words(texts: pa.Array) -> Words:
    """The words of every text."""
    raw, offsets = text_bytes(texts)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A text that ends in a word meets the next one's first word: cut there.
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = True
    stops[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(raw, starts, ends, np.searchsorted(starts, offsets))


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """Hash of the word sequence words[start:end] for each pair of starts and ends."""
    base = int(_WINDOW_BASES[which])
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(base, len(words)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(inverse(base), len(words) + 1)[starts])


def slices(batches, column: str, max_bytes: int = 2 << 20):
    """Cut Arrow batches into slices whose texts take about max_bytes together, to bound a task's memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            limit = (sizes[start - 1] if start else 0) + max_bytes
            end = max(start + 1, int(np.searchsorted(sizes, limit, side="right")))
            yield batch.slice(start, end - start)
            start = end
