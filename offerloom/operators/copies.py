"""Collapse duplicate rows into one row with a count for shuffles and joins, and expand them afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DUPLICATE_INDEX = "_copy"
DUPLICATE_COUNT = "_copies"
DUPLICATES_PER_SLICE = 10_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `_copies`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(DUPLICATE_COUNT))


def explode_duplicates(
    counts: DataFrame, copies_per_slice: int = DUPLICATES_PER_SLICE
) -> DataFrame:
    """Repeat each row `_copies` times with a 1-based `_copy` index. Large counts are sliced across tasks to avoid skew."""
    columns = [column for column in counts.columns if column != DUPLICATE_COUNT]
    slice_end_expr = f"least({DUPLICATE_COUNT}, _first + {copies_per_slice - 1})"
    return (
        counts.selectExpr(
            "*",
            f"explode(sequence(1L, {DUPLICATE_COUNT}, {copies_per_slice}L)) AS _first",
        )
        .repartition(*columns, "_first")
        .selectExpr(
            *columns,
            f"explode(sequence(_first, {slice_end_expr})) AS {DUPLICATE_INDEX}",
        )
    )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a `_copy` index that makes every row unique, so duplicates can be sampled and ranked individually."""
    return explode_duplicates(count_duplicates(df))
