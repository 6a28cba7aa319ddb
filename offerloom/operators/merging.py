"""Incremental aggregation and change detection for updating stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.rules import first_match


@dataclass(frozen=True)
class IncrementalAggregate:
    """Per-key metrics that can be updated incrementally. Each must be a sum, a minimum or a maximum.

    Call it on raw rows to aggregate them, or on partial aggregates to merge them.
    """

    key: Sequence[str]
    figures: Mapping[str, Callable[[str], Column]]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(
            *[agg_func(name).alias(name) for name, agg_func in self.figures.items()]
        )


def get_changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return new or changed rows of `after`, with `change_type` 'insert' or 'update'. Keys must be unique."""
    value_columns = [column for column in after.columns if column != key]
    change_type = first_match(
        [
            ("insert", "_before IS NULL"),
            ("update", F.col("_before") != F.struct(*value_columns)),
        ]
    )
    return (
        after.join(
            before.select(key, F.struct(*value_columns).alias("_before")), key, "left"
        )
        .select(key, change_type.alias("change_type"), *value_columns)
        .filter("change_type IS NOT NULL")
    )
