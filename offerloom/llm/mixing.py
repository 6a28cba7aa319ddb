"""Mixing sources to target weights, using only built-in DataFrame functions.

The mix is a sequence of slots, each holding one fixed-size block of words. Slot i is assigned to
the source whose cumulative weight interval contains the i-th van der Corput point. Any contiguous
range of the mix is therefore within O(log n) blocks of the target weights, whereas random sampling
would deviate by O(sqrt(n)). A source's k-th slot gets the k-th block of its shuffled documents,
which are reshuffled every epoch.

No step puts a whole source or a heavily duplicated row in one task, and there can be as many sources as documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.rules import alias_columns
from offerloom.llm.expressions import (
    document_id,
    integer_divide,
    sanitize_text,
    uniform,
    extract_words,
)
from offerloom.llm.frames import (
    is_hot_key,
    get_shuffle_partitions,
    stored,
    with_total_before,
)
from offerloom.operators.copies import DUPLICATE_INDEX, number_duplicates
from offerloom.operators.joins import skew_join

BLOCK_WORDS = 1024
MAX_EPOCHS = 3


def _row_key() -> Column:
    """Return a key that a row shares only with its duplicates."""
    return F.struct(document_id(), F.xxhash64("source", "text").alias("digest")).alias(
        "identity"
    )


@dataclass(frozen=True)
class Mix:
    """The result of `mix_sources`. `sources` lists each `source` with its `source_size` and `target`, in words.

    Each row of `spans` places `length` words of a document, starting at word `start`, in a `slot` at
    `offset`. Slots are read in ascending order; their numbers are not contiguous.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source` for each input row."""
        word_counts = self.spans.groupBy("row").agg(F.sum("length").alias("taken"))
        rows = skew_join(self.sizes, self.sources, ["source"], match_nulls=True).join(
            word_counts, "row", "left"
        )
        return rows.selectExpr(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents: one `document` struct each time an input row's middle word is sampled.

        `slot` and `offset` give that word's position. Only the last document of a source can be partially
        sampled, so each source is within half a document of its target.
        """
        midpoint = integer_divide(F.col("size"), 2) - F.col("start")
        positions = self.spans.filter((midpoint >= 0) & (midpoint < F.col("length")))
        positions = positions.select(
            "identity", "slot", (F.col("offset") + midpoint).alias("offset")
        )
        rows = self.docs.select(_row_key(), F.struct("*").alias("document"))
        is_hot = is_hot_key(self.sizes, F.xxhash64("identity"))
        regular_docs, hot_docs = (
            rows.filter(condition).dropDuplicates(["identity"])
            for condition in (~is_hot, is_hot)
        )
        # The skew join costs an extra shuffle of the texts, so use it only for hot keys.
        hot_joined = skew_join(positions.filter(is_hot), hot_docs, ["identity"])
        return (
            regular_docs.join(positions.filter(~is_hot), "identity")
            .unionByName(hot_joined)
            .select("document", "slot", "offset")
        )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order and null last."""
    sort_order = F.asc_nulls_last("source")
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned = (
        docs.select("source").distinct().repartitionByRange(num_partitions, sort_order)
    )
    # Range boundaries are sampled, so materialize the partition assignment before it is read twice.
    sources = stored(
        partitioned.withColumn(
            "ticket", (F.spark_partition_id() + 0.5) / num_partitions
        )
    )
    ranked = with_total_before(
        sources, "rank", ticket=F.col("ticket"), ties=[sort_order]
    )
    weights = F.lit([float(weight) for weight in pattern])
    return ranked.select(
        "source", weights[F.col("rank") % len(pattern)].alias("weight")
    )


def _allocate_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from sources capped by `max_epochs`."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        next_words_per_weight = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, capacity).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _allocate_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's `quota` (rounded target), `blocks` (block count) and `first` (global index of its first block)."""
    quota = F.round("target").cast("long")
    counted = sources.withColumns(
        {
            "quota": quota,
            "blocks": integer_divide(quota + (block_words - 1), block_words),
        }
    )
    return with_total_before(
        counted, "first", ticket=uniform("source"), ties=["source"], weight="blocks"
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a `slot` to every `block`.

    The first 2**k van der Corput points are exactly the multiples of 2**-k. With weights measured in
    blocks, and the points beyond their total left unused, each source gets exactly its allocated blocks.
    """
    total_blocks, num_sources = sources.selectExpr(
        "nvl(sum(blocks), 0)", "greatest(count(*), 1)"
    ).first()
    num_bits = max(total_blocks - 1, 1).bit_length()
    bin_width = max(total_blocks // num_sources, 1)
    bit_reversed = F.conv(F.reverse(F.lpad(F.bin("slot"), num_bits, "0")), 2, 10).cast(
        "long"
    )
    points = (
        sources.sparkSession.range(2**num_bits)
        .toDF("slot")
        .withColumn("point", bit_reversed)
    )
    # Binning turns the range join on cumulative weights into an equi-join, with about as many bins as sources.
    first_block = F.col("first")
    last_block = F.col("first") + F.col("blocks") - 1
    bins = F.explode(
        F.sequence(
            integer_divide(first_block, bin_width),
            integer_divide(last_block, bin_width),
        )
    )
    intervals = sources.select("first", "blocks", bins.alias("cell"))
    assigned = points.withColumn(
        "cell", integer_divide(F.col("point"), bin_width)
    ).join(intervals, "cell")
    assigned = assigned.filter(F.col("point").between(first_block, last_block)).select(
        "slot", "first"
    )
    ranked = with_total_before(
        assigned, "rank", ticket=F.col("slot") / 2.0**num_bits, within=["first"]
    )
    return ranked.select("slot", (first_block + F.col("rank")).alias("block"))


def _build_shuffled_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch, concatenate them up to its quota and split the result into blocks."""
    epochs = F.explode(
        F.sequence(F.lit(0), integer_divide(F.col("quota") - 1, F.col("source_size")))
    )
    epoch_docs = skew_join(
        sizes.filter("size > 0"), sources, ["source"], match_nulls=True
    ).withColumn("epoch", epochs)
    sort_key = uniform(F.lit(seed), "epoch", "identity", DUPLICATE_INDEX)
    with_offsets = with_total_before(
        epoch_docs,
        "before",
        ticket=sort_key,
        within=["first", "epoch"],
        ties=["identity", DUPLICATE_INDEX],
        weight="size",
    )
    doc_start = F.col("epoch") * F.col("source_size") + F.col("before")
    doc_end = F.least(doc_start + F.col("size"), F.col("quota"))
    block_indices = F.explode(
        F.sequence(
            integer_divide(doc_start, block_words),
            integer_divide(doc_end - 1, block_words),
        )
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(doc_start, block_start)
    spans = with_offsets.filter(doc_start < F.col("quota")).withColumn(
        "block", block_indices
    )
    return spans.select(
        *("row", "identity", "identity.doc_id", "source", "size", "epoch"),
        *alias_columns(
            start=span_start - doc_start,
            length=F.least(doc_end, block_start + block_words) - span_start,
            offset=span_start - block_start,
        ),
        (F.col("first") + F.col("block")).alias("block"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Mix `docs` (`doc_id`, `source`, `text`) by `weights` (`source`, `weight`), targeting `share` times their word count.

    Each source is capped at `max_epochs` times its word count; any shortfall is redistributed to the
    others by weight. Each source meets its target to the nearest word. The mix is deterministic for a
    given seed, regardless of row order or partitioning.

    Null is a valid source. Sources without a positive, finite weight contribute nothing, and multiple weights
    for one source are summed. Null and empty texts have size 0 and are never sampled. Duplicate rows and rows
    without an id are treated as ordinary documents. Empty input gives an empty mix. Other columns are ignored.
    """
    if share < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words must be positive"
        )
    word_counts = docs.select(
        _row_key(),
        "source",
        F.size(extract_words(sanitize_text())).cast("long").alias("size"),
    )
    sizes = stored(
        number_duplicates(word_counts).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf"))).select(
        "source", weight.alias("weight")
    )
    source_stats = (
        sizes.unionByName(valid_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(*alias_columns(source_size="sum(size)", weight="nvl(sum(weight), 0D)"))
        .filter("source_size IS NOT NULL")
    )
    sources = stored(
        _allocate_blocks(
            _allocate_targets(stored(source_stats), share, max_epochs), block_words
        )
    )
    active_sources = sources.filter("blocks > 0")
    spans = (
        _build_shuffled_blocks(sizes, active_sources, block_words, seed)
        .join(_schedule_blocks(active_sources), "block")
        .drop("block")
    )
    return Mix(docs, sizes, sources.select("source", "source_size", "target"), spans)
