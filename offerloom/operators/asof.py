"""Forward as-of join that avoids a per-key Cartesian product of events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.dates import cast_to_date
from offerloom.operators.joins import union_by_name


def _epoch_hour(time_col: str) -> Column:
    return F.unix_date(cast_to_date(time_col)) * 24 + F.hour(time_col)


def with_next_event_time(
    left: DataFrame,
    left_time_col: str,
    right: DataFrame,
    right_time_col: str,
    join_keys: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Add `right_time_col`: the earliest matching `right` timestamp at or after each row's, or null if none is within `tolerance`.

    Both inputs are unioned and sorted, and the next timestamp is backward-filled. The window is partitioned
    by key and hour to spread hot keys across tasks. For rows with no match in their own hour, a first
    pass over one aggregated row per key and hour supplies the next timestamp.
    """
    events = (
        union_by_name([left, right.select(*join_keys, right_time_col)])
        .withColumn("_time", F.coalesce(left_time_col, right_time_col))
        .withColumn("_hour", _epoch_hour("_time"))
    )
    later_hours_window = (
        Window.partitionBy(*join_keys)
        .orderBy(F.desc("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_hour_matches = (
        events.groupBy(*join_keys, "_hour")
        .agg(
            F.min(right_time_col).alias("_time"),
            F.max(left_time_col).alias("_last_row"),
        )
        .withColumn("_time", F.min("_time").over(later_hours_window))
        .filter(F.col("_time") <= F.col("_last_row") + tolerance)
        .select(*join_keys, "_hour", "_time", F.col("_time").alias(right_time_col))
    )
    fill_window = Window.partitionBy(*join_keys, "_hour").orderBy(F.desc("_time"))
    next_time = F.min(right_time_col).over(fill_window)
    return (
        union_by_name([events, later_hour_matches])
        .withColumn(right_time_col, next_time)
        .filter(F.col(left_time_col).isNotNull())
        .select(
            *left.columns,
            F.when(
                F.col(right_time_col) <= F.col(left_time_col) + tolerance,
                F.col(right_time_col),
            ).alias(right_time_col),
        )
    )
