"""Frequency tables, proportions and duplicate checks used to review a mailing before sign-off."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.operators.joins import skew_join, union_by_name


def frequencies(rows: DataFrame, *columns: str, into: str = "n") -> DataFrame:
    """Count rows for each observed combination of `columns`, treating null as a value."""
    return rows.groupBy(*columns).agg(F.count("*").alias(into))


def share_within(count_col: str, *group_cols: str) -> Column:
    """Return each row's fraction of its group total. Intended for aggregated counts, not raw rows."""
    return F.try_divide(
        F.col(count_col), F.sum(count_col).over(Window.partitionBy(*group_cols))
    )


def contingency_table(
    rows: DataFrame,
    factors: Sequence[str],
    within: Sequence[str] = (),
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return counts for every combination of factor levels, including empty cells.

    A factor's levels are its non-null values in each `within` group; rows with a null factor
    are excluded. `counts` maps output column names to count aggregates and defaults to a row
    count named `n`.

    The input is aggregated once. The grid is built from that aggregate and is the same size as the result.
    """
    counts = counts or {"n": F.count("*")}
    cell_counts = rows.groupBy(*within, *factors).agg(
        *[expr.alias(name) for name, expr in counts.items()]
    )
    # Both uses of cell_counts keep all of its columns and rows, so Spark computes it only once.
    levels = [F.collect_set(factor).alias(factor) for factor in factors]
    grid = cell_counts.groupBy(*within).agg(
        *levels, *[(F.max(name) * 0).alias(name) for name in counts]
    )
    for i, factor in enumerate(factors):
        # Repartition between explodes so that no single task expands an entire grid.
        grid = (grid.repartition(*within, *factors[:i]) if i else grid).withColumn(
            factor, F.explode(factor)
        )
    return (
        union_by_name([grid.withColumn("_in_grid", F.lit(True)), cell_counts])
        .groupBy(*within, *factors)
        .agg(
            F.bool_or("_in_grid").alias("_in_grid"),
            *[F.sum(name).alias(name) for name in counts],
        )
        .filter("_in_grid")
        .drop("_in_grid")
    )


def pivot_contingency_table(
    rows: DataFrame, index_cols: Sequence[str], pivot_col: str, levels: Sequence[str]
) -> DataFrame:
    """Return a wide-format contingency table with a `<pivot_col>_<level>` column for each of `levels`."""
    counts = {
        f"{pivot_col}_{level}".lower(): F.count_if(F.col(pivot_col) == level)
        for level in levels
    }
    return contingency_table(rows, index_cols, counts=counts)


def overlap_table(
    rows: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return distinct member counts `size_a`, `size_b` and `shared` for every pair of groups `a` and `b`.

    To avoid a self-join, members are counted per combination of groups they belong to, and the
    overlap matrix is built from that small aggregate.
    """
    memberships = rows.groupBy(member_col).agg(
        F.sort_array(F.collect_set(F.struct(*group_cols))).alias("sides")
    )
    membership_counts = frequencies(memberships, "sides")
    # A zero-count row containing every group ensures that pairs with no overlap appear in the output.
    zero_count_row = membership_counts.select(F.explode("sides")).agg(
        F.collect_set("col").alias("sides"), F.lit(0).alias("n")
    )
    group_size = F.max(F.when(F.col("a") == F.col("b"), F.col("shared")))
    return (
        membership_counts.unionByName(zero_count_row)
        .withColumn("a", F.explode("sides"))
        .withColumn("b", F.explode("sides"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("shared"))
        .withColumns(
            {
                f"size_{side}": group_size.over(Window.partitionBy(side))
                for side in ("a", "b")
            }
        )
    )


def get_first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Spark applies the group limit before the shuffle, so skewed keys are safe."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def find_duplicate_keys(rows: DataFrame, *key: str, **extra_aggs: Column) -> DataFrame:
    """Return each key that occurs more than once, with its `dupe_count` and any extra aggregates."""
    aggregates = [
        F.count("*").alias("dupe_count"),
        *[expr.alias(name) for name, expr in extra_aggs.items()],
    ]
    return rows.groupBy(*key).agg(*aggregates).filter("dupe_count > 1")


def repeated_rows(rows: DataFrame, *key: str, **extra_aggs: Column) -> DataFrame:
    """Return all rows with a duplicate key, plus the columns from `find_duplicate_keys`. The join is null-safe."""
    return skew_join(
        rows, find_duplicate_keys(rows, *key, **extra_aggs), key, match_nulls=True
    )


def value_range(column: str, suffix: str) -> list[Column]:
    """Return the aggregates `min_<suffix>`, `max_<suffix>` and `no_<suffix>` (the null count)."""
    return [
        F.min(column).alias(f"min_{suffix}"),
        F.max(column).alias(f"max_{suffix}"),
        F.count_if(F.col(column).isNull()).alias(f"no_{suffix}"),
    ]


class RowCountMismatchError(Exception):
    """Raised when a step that should only add columns drops or duplicates rows."""


def require_same_row_count(before: DataFrame, after: DataFrame, step: str) -> None:
    """Raise `RowCountMismatchError` if the two DataFrames have different row counts."""
    combined = before.selectExpr("true AS earlier").unionByName(
        after.selectExpr("false AS earlier")
    )
    rows_in, rows_out = combined.selectExpr(
        "count_if(earlier)", "count_if(NOT earlier)"
    ).first()
    if rows_in != rows_out:
        raise RowCountMismatchError(f"{step} took {rows_in} rows and gave {rows_out}")
