"""Elias-Fano encoding of a non-decreasing sequence, with vectorized random access to the encoded data.

n values up to u take about 2 + log2(u / n) bits each. The `low` bits of each value are bit-packed.
The remaining bits are its bucket index, unary-coded in `high`: a 0 before each bucket and a 1 per value in it.
"""

from __future__ import annotations

import numpy as np

from offerloom.llm.batches import lengths_to_offsets

_BYTE_LOW_BITS = 0x0101010101010101
_BYTE_HIGH_BITS = 0x8080808080808080
# Lookup table: entry 8 * byte + k is the position of that byte's k-th set bit.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable"
).ravel()


class _SelectIndex:
    """Index for finding the k-th set bit of a bit vector using cumulative per-word popcounts."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._before = lengths_to_offsets(np.bitwise_count(words))

    def __len__(self) -> int:
        return int(self._before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        index = np.searchsorted(self._before, ranks, "right") - 1
        word = self._words[index]
        rank = (ranks - self._before[index]).view(np.uint64)
        # Each byte of `prefix_sums` counts the set bits up to and including that byte of the word.
        prefix_sums = np.bitwise_count(word.view(np.uint8)).view("<u8") * _BYTE_LOW_BITS
        shift = (
            np.bitwise_count(
                ((rank * _BYTE_LOW_BITS | _BYTE_HIGH_BITS) - prefix_sums)
                & _BYTE_HIGH_BITS
            )
            * 8
        )
        lookup_index = (
            ((word >> shift) & 255) * 8 + rank - (((prefix_sums << 8) >> shift) & 255)
        )
        return 64 * index + shift + _SELECT_IN_BYTE[lookup_index.view(np.int64)]


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a sequence as bytes, laid out as: low-bit width, high word count, high words, low bits."""
    max_value = int(values[-1]) if len(values) else 0
    width = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
    high = np.zeros(((max_value >> width) + len(values) + 2) // 64 * 64 + 64, bool)
    high[(values >> width) + np.arange(1, len(values) + 1)] = True
    low = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=width,
        bitorder="little",
    )
    header = np.array([width, len(high) // 64], "<u8").view(np.uint8)
    packed = [np.packbits(bits, bitorder="little") for bits in (high, low)]
    return np.concatenate([header, *packed, np.zeros(8, np.uint8)])


class EliasFano:
    """A view over the output of `encode` that reads values without decoding the whole sequence."""

    def __init__(self, data: np.ndarray):
        self._width, num_words = data[:16].view("<u8").tolist()
        high = data[16 : 16 + 8 * num_words].view("<u8")
        low = data[16 + 8 * num_words :]
        self._ones = _SelectIndex(high)
        self._zeros = _SelectIndex(~high)
        # Overlapping 8-byte windows at every byte offset, so one read and one shift give any value's low bits.
        self._low = np.ndarray(len(low) - 7, "<i8", low, strides=1)
        self._mask = (1 << self._width) - 1

    def __len__(self) -> int:
        return len(self._ones)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (self._low[bit_offsets >> 3] >> (bit_offsets & 7)) & self._mask

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._ones.select(indices) - indices - 1
        ) << self._width | self._low_bits(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self._width, len(self._zeros) - 2)
        target_low = targets & self._mask
        index = self._zeros.select(bucket) - bucket
        bucket_end = self._zeros.select(bucket + 1) - bucket - 1
        upper_bound = bucket_end.copy()
        active = np.flatnonzero(index < bucket_end)
        while len(active):
            left, right = index[active], upper_bound[active]
            middle = (left + right) >> 1
            is_below = self._low_bits(middle) < target_low[active]
            index[active] = left = np.where(is_below, middle + 1, left)
            upper_bound[active] = right = np.where(is_below, right, middle)
            active = active[left < right]
        return index, (index < bucket_end) & (self._low_bits(index) == target_low)
