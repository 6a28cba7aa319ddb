"""One shard of an n-gram model, stored as a trie of Elias-Fano encoded levels in a memory-mapped Arrow file.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets"
(2017). N-grams are passed as arrays with one row per position and one column per n-gram.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs

from offerloom.llm.batches import lengths_to_offsets, run_starts
from offerloom.llm.elias_fano import EliasFano, encode

# Lookup table from quantised byte to probability. Resolution is highest near 1, and the last code maps to 0.
PROBABILITIES = np.append(10.0 ** -((np.arange(255) / 64) ** 2), 0.0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = np.rint(
        64 * np.sqrt(-np.log10(np.clip(probabilities, PROBABILITIES[-2], 1.0)))
    )
    return np.where(probabilities > 0, codes, 255).astype(np.uint8)


def _build_level(
    parents: np.ndarray,
    num_contexts: int,
    words: np.ndarray,
    probs: np.ndarray,
    backoff: np.ndarray,
) -> dict:
    """Encode one trie level. Each context's word ids are offset by the preceding value to keep the sequence sorted."""
    deltas = np.where(run_starts(parents), words + 1, np.diff(words, prepend=0))
    arrays = {
        "pointers": encode(
            lengths_to_offsets(np.bincount(parents, minlength=num_contexts))
        ),
        "words": encode(lengths_to_offsets(deltas)),
        # The trailing entries are the defaults for missing n-grams.
        "own": quantise(np.append(probs, 0.0)),
        "backoff": quantise(np.append(backoff, 1.0)),
    }
    return {name: array.tobytes() for name, array in arrays.items()}


def build_levels(
    ngrams: np.ndarray,
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    discounts: Sequence[float],
) -> pa.Table:
    """Build a trie, one row per level, from distinct sorted `ngrams` using interpolated absolute discounting.

    `own` is a node's discounted probability, (count - discount) / context count. The discounted mass becomes
    the context's `backoff`, the weight of the next shorter context. Leaves with no probability are not stored.
    """
    is_run_start, levels = run_starts(ngrams[0]), []
    words = ngrams[0][is_run_start]
    totals = first_word_counts[is_run_start]
    parents = np.zeros(len(words), np.int64)
    num_contexts = 1
    probs = np.empty(0)
    for word_ids, discount in zip(ngrams[1:], discounts, strict=True):
        context_ids = np.cumsum(is_run_start) - 1
        is_run_start = is_run_start | run_starts(word_ids)
        next_parents = context_ids[is_run_start]
        node_counts = np.add.reduceat(counts, np.flatnonzero(is_run_start))
        levels.append(
            _build_level(
                parents,
                num_contexts,
                words,
                probs,
                discount * np.bincount(next_parents) / totals,
            )
        )
        parents = next_parents
        num_contexts = len(words)
        words = word_ids[is_run_start]
        probs = (node_counts - discount) / totals[next_parents]
        totals = node_counts
    has_mass = probs > 0
    levels.append(
        _build_level(
            parents[has_mass],
            num_contexts,
            words[has_mass],
            probs[has_mass],
            np.empty(0),
        )
    )
    return pa.Table.from_pylist(
        levels, pa.schema([(name, pa.large_binary()) for name in levels[0]])
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_trie(levels: pa.Table, uri: str) -> None:
    """Write to a unique temporary path and rename, so that a failed or duplicate task never leaves `uri` partial."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, levels.schema
    ) as writer:
        writer.write_table(levels, max_chunksize=1)
    filesystem.move(temp_path, path)


class _Level:
    def __init__(self, row: pa.RecordBatch):
        pointers, words, self.own, self.backoff = (
            np.frombuffer(col[0].as_buffer(), np.uint8) for col in row.columns
        )
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(words)

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1. Consecutive equal parents are decoded once."""
        query_idx = np.flatnonzero(parents >= 0)
        is_run_start = run_starts(parents[query_idx])
        contexts = parents[query_idx][is_run_start]
        context_idx = np.cumsum(is_run_start) - 1
        start = self._pointers.at(contexts)
        end = self._pointers.at(contexts + 1)
        has_children = start < end
        base = np.zeros_like(start)
        base[has_children] = self._words.at(start[has_children])
        query_idx = query_idx[has_children[context_idx]]
        context_idx = context_idx[has_children[context_idx]]
        positions, is_match = self._words.successor(
            base[context_idx] + words[query_idx] + 1
        )
        nodes = np.full(len(parents), -1)
        nodes[query_idx] = np.where(
            is_match & (positions <= end[context_idx]), positions - 1, -1
        )
        return nodes


class Trie:
    """Reader for a saved shard. Local files are memory-mapped; files on other filesystems are read into memory."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as source:
            self._levels = [
                _Level(row) for row in pa.ipc.open_file(source).read_all().to_batches()
            ]

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return two rows of codes per position of sorted `ngrams` after the first: context backoff, then `own`."""
        nodes = np.zeros(ngrams.shape[1], np.int64)
        is_run_start = np.zeros(ngrams.shape[1], bool)
        codes = []
        for depth, (level, word_ids) in enumerate(
            zip(self._levels, ngrams, strict=True)
        ):
            is_run_start |= run_starts(word_ids)
            nodes = level.children(nodes[is_run_start], word_ids[is_run_start])[
                np.cumsum(is_run_start) - 1
            ]
            if depth > 0:
                codes.append(level.own[nodes])
            if depth < len(ngrams) - 1:
                codes.append(level.backoff[nodes])
        return np.stack(codes)
