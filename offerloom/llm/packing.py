"""Pack tokenized documents into training sequences with best-fit decreasing, avoiding unnecessary splits.

The method follows Ding et al., "Fewer truncations improve language modeling" (2024). Placement depends
only on the histogram of piece lengths, so the plan is computed once from that histogram and each piece
is assigned a slot by its rank among pieces of the same length. The result is equivalent to a single
best-fit pass over the whole corpus, regardless of the number of tasks.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.batches import Batches, slice_batches
from offerloom.llm.expressions import (
    document_id,
    integer_divide,
    sanitize_text,
    uniform,
)
from offerloom.llm.frames import number_hot_duplicates, stored, with_total_before
from offerloom.llm.tokenizing import Encoder, extract_merge_ranks
from offerloom.operators.copies import DUPLICATE_INDEX

SEQUENCE_TOKENS = 2048
MAX_BROADCAST_PLACEMENTS = 500_000


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each full `text`, append `eos_id`, and split the result only if it exceeds `capacity` tokens.

    Each row has `doc_id`, a 0-based `piece` index, its `start` and `length` in tokens, and its `ids` as
    little-endian 32-bit integers. Only a document's first piece can be shorter than `capacity`. A null or
    empty text yields just `eos_id`, and special token strings are encoded as plain text. Duplicate rows
    and rows without an id are kept. Other columns are dropped.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, extract_merge_ranks(tokenizer_json))
    )
    names = ["doc_id", "piece", "start", "length", "ids"]
    schema = pa.schema(
        zip(names, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()])
    )

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = None
        for batch in slice_batches(batches, "text"):
            encoder = encoder or Encoder(*tokenizer.value)
            (all_ids, offsets), rows = encoder.encode(batch["text"]), []
            for doc_id, (doc_start, doc_end) in zip(
                batch["doc_id"].to_pylist(), itertools.pairwise(offsets)
            ):
                ids = np.append(all_ids[doc_start:doc_end], eos_id).astype("<u4")
                boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
                for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
                    rows.append(
                        (doc_id, piece, start, end - start, ids[start:end].tobytes())
                    )
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    texts = docs.select(document_id(), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class OpenBins:
    """Ranges of consecutive bin ids, indexed by free space.

    A segment tree stores the maximum free space under each node, so the best fit for a given
    length is found in a single root-to-leaf traversal.
    """

    def __init__(self, capacity: int):
        self._leaves = 2 ** capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a best-fitting bin range for `length` and return (free space, bins), or None if no bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


class Placement(NamedTuple):
    """Assigns pieces of one `length` ranked in [`first_rank`, `end_rank`) to consecutive bins, `each` per bin."""

    length: int
    first_rank: int
    end_rank: int
    each: int
    first_bin: int
    first_offset: int


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan best-fit decreasing from a length histogram. Runtime and plan size depend on `capacity`, not the counts.

    A bin that receives a piece remains the best fit for that length until no more fit, followed by
    any bin with the same initial free space. One lookup therefore fills a whole range of bins.
    """
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    open_bins = OpenBins(capacity)
    num_bins = 0
    plan = []
    for length in sorted(counts, reverse=True):
        placed = 0
        while remaining := counts[length] - placed:
            new_bins = range(
                num_bins, num_bins + (remaining - 1) // (capacity // length) + 1
            )
            free_space, bins = open_bins.take_tightest(length) or (capacity, new_bins)
            per_bin = min(free_space // length, remaining)
            bins_used = min(len(bins), remaining // per_bin)
            plan.append(
                Placement(
                    length,
                    placed,
                    placed + bins_used * per_bin,
                    per_bin,
                    bins.start,
                    capacity - free_space,
                )
            )
            open_bins.add(free_space - per_bin * length, bins[:bins_used])
            open_bins.add(free_space, bins[bins_used:])
            placed = placed + bins_used * per_bin
            num_bins = max(num_bins, bins.stop)
    return plan


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack pieces by `length`, assigning each a 0-based `sequence_id` and an `offset` within it, without gaps.

    Pieces of equal length are ordered by a hash of their columns, so the result is deterministic. Duplicate
    rows each get a slot, and hot duplicates are spread across all tasks. The plan is built from a histogram of
    at most `capacity` lengths. A length that is null, 0 or over `capacity` raises ValueError. Empty input
    returns no rows. Existing `sequence_id` and `offset` columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(F.col("length").cast("long"), F.struct("*").alias("piece"))
    rows = stored(rows.withColumn("digest", F.xxhash64("piece")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    plan = plan_best_fit(dict(rows.groupBy(valid_length).count().collect()), capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    placements = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )
    numbered = number_hot_duplicates(rows, F.col("digest"))
    ranked = with_total_before(
        numbered, "rank", ticket=uniform("digest", DUPLICATE_INDEX), within=["length"]
    )
    joined = ranked.join(
        (
            F.broadcast(placements)
            if len(plan) <= MAX_BROADCAST_PLACEMENTS
            else placements
        ),
        "length",
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return joined.filter(
        (relative_rank >= 0) & (F.col("rank") < F.col("end_rank"))
    ).select(
        "piece.*",
        (F.col("first_bin") + integer_divide(relative_rank, F.col("each"))).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + relative_rank % F.col("each") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one training row per `sequence_id`, with its `ids` and its pieces' `doc_ids` and `offsets` in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
