"""DataFrame transformations shared by the corpus operators. They use only built-in DataFrame functions."""

from __future__ import annotations

import contextlib
import operator
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerloom.llm.expressions import prefix_scan
from offerloom.operators.copies import DUPLICATE_INDEX, number_duplicates
from offerloom.session import configured
from offerloom.sources.scratch import materialize, materialized

# A hot key is a repeated value that occurs in more than 1 in N rows, so there are always fewer than N hot keys.
HOT_KEY_ONE_IN = 10_000

# Shuffle files can be as large as the corpus and are never read again once a step is materialized.
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the cluster's shared directory and clean up its shuffle files."""
    with configured(frame.sparkSession, _LOW_DISK_CONF):
        return materialize(frame)


@contextlib.contextmanager
def stored_briefly(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize `frame` like `stored`, but only for the duration of a `with` block."""
    with configured(frame.sparkSession, _LOW_DISK_CONF), materialized(frame) as rows:
        yield rows


def is_hot_key(rows: DataFrame, key_hash: Column) -> Column:
    """Return a predicate that is true where `key_hash` is too frequent in `rows` to process in a single task."""
    counts = rows.groupBy(key_hash.alias("digest")).count()
    hot_keys = counts.filter(F.col("count") > max(1, rows.count() // HOT_KEY_ONE_IN))
    return key_hash.isin([row.digest for row in hot_keys.collect()])


def number_hot_duplicates(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Add `_copy`, a 1-based index over identical rows with a hot key. All other rows get 1 and are not shuffled."""
    is_hot = is_hot_key(rows, key_hash)
    return (
        rows.filter(~is_hot)
        .withColumn(DUPLICATE_INDEX, F.lit(1).cast("long"))
        .unionByName(number_duplicates(rows.filter(is_hot)))
    )


def with_total_before(
    rows: DataFrame,
    into: str,
    *,
    ticket: Column,
    within: Sequence[str] = (),
    ties: Sequence[Column | str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add `into`, the sum of `weight` over preceding rows in each `within` group, or the 0-based rank if unweighted.

    Rows are ordered by the sort key `ticket`, which must be uniformly distributed over [0, 1), and then by
    `ties`. Each group is split into one key range per shuffle partition, so no task holds a whole group.
    The result does not depend on the partition count. `rows` is read twice.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    range_id = F.floor(ticket * get_shuffle_partitions(rows.sparkSession))
    sliced = rows.withColumn("_slice", F.struct(*within, range_id.alias("_part")))
    slice_totals = sliced.groupBy("_slice").agg(F.sum(row_weight).alias("_total"))
    sorted_slices = F.sort_array(F.collect_list(F.struct("_slice", "_total"))).alias(
        "_slices"
    )
    groups = slice_totals.groupBy(*(F.col("_slice")[name] for name in within)).agg(
        sorted_slices
    )

    def compute_offset(entry: Column, end: Column) -> Column:
        return F.struct(
            entry["_slice"].alias("_slice"), (end - entry["_total"]).alias("_before")
        )

    slice_offsets = groups.select(
        F.inline(
            F.zip_with(
                "_slices",
                prefix_scan(F.col("_slices._total"), operator.add),
                compute_offset,
            )
        )
    )
    slice_window = (
        Window.partitionBy("_slice")
        .orderBy(ticket, *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("_before") + F.sum(row_weight).over(slice_window) - row_weight
    return sliced.join(slice_offsets, "_slice").select(
        *rows.columns, prefix_sum.alias(into)
    )
