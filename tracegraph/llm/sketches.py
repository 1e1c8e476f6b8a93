"""Shingle sets and one-permutation MinHash sketches of Arrow text columns."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracegraph.llm.words import mix, span_hashes, split_words

SHINGLE_WORDS = 5


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the shingles of each text, sorted within the text, and the texts' n + 1 offsets.

    Words are compared with A-Z folded to a-z. A text with fewer words than a
    shingle has its whole word sequence as its only one; one without words has none.
    """
    words = split_words(texts)
    counts = np.diff(words.bounds)
    sizes = np.where(counts >= shingle_words, counts - shingle_words + 1, np.minimum(counts, 1))
    firsts = np.repeat(words.bounds[:-1] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    width = np.repeat(np.minimum(counts, shingle_words), sizes)
    hashes = span_hashes(words.hashes(lower=True), firsts, firsts + width)
    owner = np.repeat(np.arange(len(counts)), sizes)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))


@lru_cache(maxsize=4)
def _orders(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """For each bin, the random order in which it looks for a filled bin, and each bin's place in that order."""
    places = np.random.default_rng(7919).random((bins, bins)).argsort(axis=1).astype(np.int32)
    return places.argsort(axis=1).astype(np.int32), places


def one_permutation_sketches(hashes: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """MinHash values, one row per non-empty set: bins (a power of two) values each.

    One hash per element suffices: its top bits choose the bin, and the bin
    keeps its smallest hash. An empty bin takes the value of the first filled
    bin in its own random order over all bins, which is the same for every
    set, so any two bins agree with a probability near the sets' Jaccard
    similarity (optimal densification).
    """
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    cell = owner * bins + (hashes >> np.uint64(64 - bins.bit_length() + 1)).astype(np.int64)
    first = np.ones(len(cell), bool)
    first[1:] = cell[1:] != cell[:-1]
    filled = np.zeros((n, bins), bool)
    values = np.zeros((n, bins), np.uint64)
    filled.ravel()[cell[first]] = True
    values.ravel()[cell[first]] = hashes[first]
    search, places = _orders(bins)
    result = values.copy()
    rows, cols = np.nonzero(~filled)
    for attempt in range(24):
        if not len(rows):
            return result
        donor = search[cols, attempt]
        hit = filled[rows, donor]
        result[rows[hit], cols[hit]] = values[rows[hit], donor[hit]]
        rows, cols = rows[~hit], cols[~hit]
    # What is left belongs to sets with few filled bins: take the earliest of those directly.
    for row in np.unique(rows):
        own, missing = np.flatnonzero(filled[row]), cols[rows == row]
        if len(own):
            result[row, missing] = values[row, own[places[np.ix_(missing, own)].argmin(axis=1)]]
    return result


def band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """One 64-bit key per band of rows_per_band values; different bands never share keys on purpose."""
    n, bins = sketches.shape
    bands = sketches.reshape(n, bins // rows_per_band, rows_per_band)
    keys = np.zeros(bands.shape[:2], np.uint64)
    for i in range(rows_per_band):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i] + np.uint64(i + 1))
    return mix(keys + np.arange(bands.shape[1], dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


PARITY_WORDS = 4


def set_sums(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set, which identify it whatever the order of its elements."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(salt)))]) for salt in (1, 2)]
    return tuple((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums)


def parities(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each set, whether the number of its elements in each of 256 bins is odd, as PARITY_WORDS integers.

    Two sets differ in at least as many elements as their parities in bits.
    """
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    odd = np.bincount(owner * 64 * PARITY_WORDS + (hashes & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=n * 64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(n, -1), axis=1).view(np.int64)


def may_reach(percent: int, a: str, b: str) -> Column:
    """False only if the sets of rows ``a`` and ``b`` (n_shingles, parity) are surely less alike than ``percent``."""
    n_a, n_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differing = sum((F.bit_count(F.col(f"{a}.parity.p{i}").bitwiseXOR(F.col(f"{b}.parity.p{i}"))) for i in range(PARITY_WORDS)), F.lit(0))
    return ((100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
            & ((100 + percent) * differing <= (100 - percent) * (n_a + n_b)))
