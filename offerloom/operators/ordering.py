"""Row numbers and running totals over a whole table, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.operators.joins import broadcast_if_small, skew_join
from offerloom.sources.scratch import materialize

# `monotonically_increasing_id` stores the partition ID in its upper bits and the row index in these lower bits.
ROW_BITS = 33


def _range_partition(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Range-partition and sort `df`, adding the partition ID `_slice` and each row's `_position` in its group.

    `_size` is the group's row count, `_weight` its total weight and `_weight_before` its weight in
    earlier partitions. Range boundaries are sampled, so the partitions are materialized to ensure
    both reads see the same boundaries. The windows run over one row per group and shuffle partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumn("_row", F.monotonically_increasing_id())
    ).withColumn("_slice", F.shiftright("_row", ROW_BITS))
    group_window = Window.partitionBy("_group")
    offsets = (
        partitioned.groupBy(*within, "_slice")
        .agg(
            F.min("_row").alias("_first"),
            F.count("*").alias("_rows"),
            F.sum(weight).alias("_sum"),
        )
        # A non-constant key avoids Spark's unpartitioned window warning when `within` is empty.
        .withColumn("_group", F.struct(F.isnull("_slice"), *within))
        .select(
            *within,
            "_slice",
            (
                F.sum("_rows").over(group_window.orderBy("_slice"))
                - F.col("_rows")
                - F.col("_first")
                + 1
            ).alias("_offset"),
            (F.sum("_sum").over(group_window.orderBy("_slice")) - F.col("_sum")).alias(
                "_weight_before"
            ),
            F.sum("_rows").over(group_window).alias("_size"),
            F.sum("_sum").over(group_window).alias("_weight"),
        )
    )
    joined = skew_join(
        partitioned, broadcast_if_small(offsets), [*within, "_slice"], match_nulls=True
    )
    return joined.withColumn("_position", F.col("_row") + F.col("_offset"))


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    into: str = "position",
    *,
    within: Sequence[str] = (),
    size_into: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per `within` group; `size_into` names an optional column for the group size.

    `order_by` must not have large ties, since tied rows stay in one partition (see `number_duplicates`).
    """
    size_columns = [F.col("_size").alias(size_into)] if size_into else []
    return _range_partition(df, order_by, within, F.lit(1)).select(
        *df.columns, F.col("_position").alias(into), *size_columns
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight: str
) -> DataFrame:
    """Add a 1-based `position` and the `running_total` of `weight` in `order_by` order, plus its grand `total`."""
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _range_partition(df, order_by, (), F.col(weight)).select(
        *df.columns,
        F.col("_position").alias("position"),
        (F.col("_weight_before") + F.sum(weight).over(running_window)).alias(
            "running_total"
        ),
        F.col("_weight").alias("total"),
    )
