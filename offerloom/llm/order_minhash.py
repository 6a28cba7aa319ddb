"""Executor-side routines for near-duplicate detection: shingling, Order MinHash sketches and sequence alignment.

The sketch follows Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from offerloom.llm.batches import rank_in_run, run_starts, splitmix64, split_words

# An odd number near 2**64 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B97F4A7C15
_RANK_BATCH_SIZE = 2**20
_ROW_BATCH_SIZE = 128


def _combine_hashes(hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise into an order-sensitive hash."""
    return splitmix64(
        functools.reduce(
            lambda acc, x: acc * _MULTIPLIER + x, hashes, np.ones(1, np.uint64)
        )
    )


def hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's hashed shingles of `width` lowercased words. A shorter text yields a single shingle."""
    words = split_words(pc.utf8_lower(texts))
    hashes = pd.util.hash_array(
        words.distinct.to_numpy(zero_copy_only=False), categorize=False
    )[words.codes]
    num_shingles = max(len(hashes) - width + 1, 0)
    shingles = _combine_hashes(
        hashes[offset : offset + num_shingles] for offset in range(width)
    )
    for start, end in itertools.pairwise(words.offsets.tolist()):
        yield (
            shingles[start : end - width + 1]
            if end - start >= width
            else _combine_hashes(hashes[start:end, None])
        )


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles become distinct."""
    if run_starts(np.sort(shingles)).all():
        return shingles
    order = np.argsort(shingles, kind="stable")
    occurrence_idx = np.empty_like(shingles)
    occurrence_idx[order] = rank_in_run(shingles[order])
    return shingles + splitmix64((shingles | 1) * occurrence_idx)


class OrderMinHasher:
    """Samples `length` shingles under each of `num_permutations` random permutations, preserving text order."""

    def __init__(self, num_permutations: int, length: int):
        self._salts = splitmix64(np.arange(1, num_permutations + 1)) | 1
        self._length = length

    def pick(self, shingles: np.ndarray) -> np.ndarray:
        """Return the sampled shingles, one row per permutation, zero-padded if the text has too few."""
        labelled = label_occurrences(shingles)
        sample_size = min(self._length, len(shingles))
        samples = np.zeros((len(self._salts), self._length), np.uint64)
        batch_size = max(1, _RANK_BATCH_SIZE // len(shingles))
        for start in range(0, len(self._salts), batch_size):
            ranks = self._salts[start : start + batch_size, None] * labelled
            rows = np.arange(len(ranks))
            positions = np.empty((len(ranks), sample_size), np.int64)
            for i in range(sample_size):
                positions[:, i] = min_idx = ranks.argmin(axis=1)
                ranks[rows, min_idx] = 2**64 - 1
            samples[start : start + batch_size, :sample_size] = shingles[
                np.sort(positions)
            ]
        return samples

    def signatures(self, shingled_texts: Iterable[np.ndarray]) -> np.ndarray:
        """Return one hash per text and permutation. Hashes match only if the sampled shingles and their order do."""
        samples = np.stack([self.pick(shingles) for shingles in shingled_texts])
        return _combine_hashes([self._salts, *np.moveaxis(samples, 2, 0)]).view(
            np.int64
        )


def banded_lcs_length(
    a: np.ndarray, b: np.ndarray, max_skips_a: int, max_skips_b: int
) -> int:
    """Return a lower bound on the LCS length, exact if the LCS stays within both skip limits.

    Each row of the DP table is one integer, with a 0 bit wherever the row's value increases (Hyyrö,
    "Bit-parallel LCS-length computation revisited", 2004). Only columns inside the band are stored.
    """
    matches, row, left, right = 0, 0, 0, 0
    for batch_start in range(0, len(a), _ROW_BATCH_SIZE):
        batch = a[batch_start : batch_start + _ROW_BATCH_SIZE]
        start = min(max(batch_start - max_skips_a, 0), right)
        stop = min(batch_start + len(batch) + max_skips_b, len(b))
        increments = ~row & ((1 << (right - left)) - 1)
        matches += (increments & ((1 << (start - left)) - 1)).bit_count()
        band_mask = (1 << (stop - start)) - 1
        row = band_mask ^ (increments >> (start - left))
        left = start
        right = stop
        for match_mask in np.packbits(
            batch[:, None] == b[start:stop], axis=1, bitorder="little"
        ):
            hits = row & int.from_bytes(match_mask.tobytes(), "little")
            row = ((row + hits) | (row - hits)) & band_mask
    return matches + (right - left) - row.bit_count()


def has_common_subsequence(a: np.ndarray, b: np.ndarray, min_length: int) -> bool:
    """Check for a common subsequence of at least `min_length` shingles, widening the band only as needed."""
    if (
        len(
            np.intersect1d(
                label_occurrences(a), label_occurrences(b), assume_unique=True
            )
        )
        < min_length
    ):
        return False
    max_skips_a = len(a) - min_length
    max_skips_b = len(b) - min_length
    band = abs(len(a) - len(b)) + 32
    while (
        banded_lcs_length(a, b, min(band, max_skips_a), min(band, max_skips_b))
        < min_length
    ):
        if band >= max(max_skips_a, max_skips_b):
            return False
        band *= 4
    return True
