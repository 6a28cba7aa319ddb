"""Join helpers for skewed keys and size-checked broadcasts."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.rules import all_of

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join whose hot keys adaptive query execution can split.

    Spark splits a skewed partition only if both sides come straight from the join's own shuffles.
    A side that was just grouped or joined by the same key skips its shuffle, leaving the hot key in
    one task. To force the shuffle, the condition also compares a key hash salted for this join.
    If both sides are unique on the keys, use a plain join to avoid the extra shuffle.
    """
    right_keys = {key: f"_other_{key}" for key in keys}
    salt = F.lit(",".join(left.columns))
    hash_condition = F.xxhash64(salt, *keys) == F.xxhash64(salt, *right_keys.values())
    key_conditions = [
        F.equal_null(key, right_key) if match_nulls else F.col(key) == F.col(right_key)
        for key, right_key in right_keys.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_keys),
        all_of([hash_condition, *key_conditions]),
        how,
    ).drop(*right_keys.values())


def left_join_skewed_right(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left join that tolerates skewed keys in `right`.

    Spark never splits the right side of a left join. It does split both sides of an inner join,
    so matched and unmatched rows are computed separately, reusing one shuffle of `left`.
    """
    # Use null-safe equality: otherwise only the inner join would filter out null keys, preventing shuffle reuse.
    non_null_right = right.dropna(subset=list(keys))
    unmatched = skew_join(
        left,
        non_null_right.select(*keys).distinct(),
        keys,
        "left_anti",
        match_nulls=True,
    )
    return union_by_name(
        [skew_join(left, non_null_right, keys, match_nulls=True), unmatched]
    )


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None without fetching rows if it exceeds the row or byte limit."""
    # Arrow rejects a null struct whose fields are declared non-nullable.
    limited = df.limit(max_rows + 1).select(
        F.struct("*").cast(df.schema.toNullable()).alias("row")
    )
    within_limits = (F.count("*") <= max_rows) & (
        F.zeroifnull(F.sum(F.octet_length(F.to_json("row")))) <= MAX_BROADCAST_BYTES
    )
    (rows,) = (
        limited.select(F.when(within_limits, F.collect_list("row"))).toArrow().column(0)
    )
    return pa.Table.from_struct_array(rows.values) if rows.is_valid else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate a lookup table and mark it for broadcast if it is within the size limits.

    A larger table is returned unchanged, and joins with it shuffle as usual.
    """
    table = collect_if_small(df, max_rows)
    schema = df.schema.toNullable()
    return (
        df
        if table is None
        else F.broadcast(df.sparkSession.createDataFrame(table, schema))
    )
