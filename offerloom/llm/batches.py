"""Helpers for tasks that process text in Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 4 * 2**20


def slice_batches(
    batches: Batches, *columns: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of up to `max_bytes` of text. An oversized row gets its own slice."""
    for batch in batches:
        end_offsets = np.cumsum(
            sum(pc.binary_length(batch[column]).to_numpy() for column in columns)
        )
        start = 0
        while start < len(batch):
            start_offset = end_offsets[start - 1] if start else 0
            stop = max(
                start + 1,
                int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
            )
            yield batch.slice(start, stop - start)
            start = stop
        # Otherwise Arrow's allocator retains its peak memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def iter_rows(batches: Batches) -> Iterator[dict[str, Any]]:
    """Yield rows as dicts, converting one at a time because each may hold a large packed array."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a text batch. The words of text i are `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which holds one integer per distinct word, over the words of each text."""
        return np.diff(lengths_to_offsets(word_values[self.codes])[self.offsets])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. The input must not contain nulls."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(parts.values), 0)
    encoded = parts.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        parts.offsets.to_numpy()
    ]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def rank_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(np.where(run_starts(values), indices, 0))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers that maps 0 to 0."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
