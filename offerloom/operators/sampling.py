"""Reproducible random assignment: exact stratified sampling and a global holdout.

Sampling never uses `rand()`. Rows are ordered by a hash of their values and the seed, so the same
rows are selected regardless of task retries, row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.rules import first_match, yes_no_flag
from offerloom.operators.joins import broadcast_if_small, skew_join

Share = Fraction | float | str

DEFAULT_SEED = 2023
BUCKET_BITS = 14


def exact_share(share: Share) -> Fraction:
    """Parse a share as an exact fraction: 0.1 becomes one tenth and '1/3' one third."""
    fraction = Fraction(str(share)).limit_denominator(1_000_000)
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {share}")
    return fraction


def sample_size(size_column: str, share: Share) -> Column:
    """Compute floor(share * size_column) using integer arithmetic."""
    fraction = exact_share(share)
    return F.expr(f"{size_column} * {fraction.numerator}L div {fraction.denominator}")


def sampling_hash(columns: Sequence[str], seed: int, salt: str) -> Column:
    """Return a seeded 64-bit hash of `columns`. Different salts give independent samples."""
    return F.xxhash64(F.lit(f"{seed}/{salt}"), *columns)


def assign_stratified_labels(
    rows: DataFrame,
    into: str,
    shares: Mapping[str, Share],
    *,
    strata: Sequence[str],
    identity: Sequence[str],
    seed: int = DEFAULT_SEED,
    size_into: str | None = None,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Assign each label to exactly floor(share * n) random rows in every stratum of n rows.

    Labels are written to column `into`, null for unsampled rows; `size_into` names a column for n.
    The `identity` columns must form a unique key (see `number_duplicates`). Null is its own stratum.

    To avoid sorting a whole stratum, a histogram of the sampling hashes locates the bucket containing
    each quota's cutoff. Only that bucket is ranked to find the cutoff row, and every row is then
    compared with it. `rows` is read three times, so materialize it if it is expensive to compute.
    """
    if sum(map(exact_share, shares.values())) > 1:
        raise ValueError(f"the shares add up to more than 1: {dict(shares)}")
    sort_key = F.struct(sampling_hash(identity, seed, into).alias("_ticket"), *identity)
    keyed_rows = rows.withColumns(
        {"_stratum": F.struct(F.lit(0).alias("_all"), *strata), "_place": sort_key}
    )
    cutoffs = broadcast_if_small(
        _compute_cutoffs(keyed_rows, list(shares.values()), bucket_bits)
    )
    label = first_match(
        (name, f"_place <= _last_{index}") for index, name in enumerate(shares)
    )
    size_columns = [F.col("_size").alias(size_into)] if size_into else []
    return skew_join(keyed_rows, cutoffs, ["_stratum"]).select(
        *rows.columns, *size_columns, label.alias(into)
    )


def _compute_cutoffs(
    keyed_rows: DataFrame, shares: Sequence[Share], bucket_bits: int
) -> DataFrame:
    """Return each stratum's `_size` and `_last_<i>`, the sort key of the last row within the first i + 1 quotas."""
    bucketed = keyed_rows.select(
        "_stratum",
        "_place",
        F.shiftright("_place._ticket", 64 - bucket_bits).alias("_bucket"),
    )
    stratum_window = Window.partitionBy("_stratum")
    cutoff_ranks, cumulative_size = [], F.lit(0)
    for share in shares:
        cumulative_size = cumulative_size + sample_size("_size", share)
        cutoff_ranks.append(cumulative_size)
    cutoff_buckets = (
        bucketed.groupBy("_stratum", "_bucket")
        .agg(F.count("*").alias("_rows"))
        .select(
            "*",
            F.sum("_rows").over(stratum_window).alias("_size"),
            (
                F.sum("_rows").over(stratum_window.orderBy("_bucket")) - F.col("_rows")
            ).alias("_before"),
        )
        .withColumn("_ends", F.array(*cutoff_ranks))
        # Keep the first bucket for an empty quota, so that every stratum reports its size.
        .filter(
            "exists(_ends, _end -> greatest(_end, 1) BETWEEN _before + 1 AND _before + _rows)"
        )
    )
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy("_place")
    )
    return (
        bucketed.join(broadcast_if_small(cutoff_buckets), ["_stratum", "_bucket"])
        .repartition("_stratum")
        .withColumn("_rank", rank)
        .groupBy("_stratum", "_size")
        .agg(
            *[
                F.expr(f"max(if(_rank = _ends[{i}], _place, NULL)) AS _last_{i}")
                for i in range(len(shares))
            ]
        )
    )


def with_control_group(
    rows: DataFrame,
    share: Share,
    *,
    strata: Sequence[str],
    identity: Sequence[str],
    seed: int = DEFAULT_SEED,
    size_into: str | None = None,
) -> DataFrame:
    """Add `control_group`: 'Y' for exactly floor(share * n) random rows per stratum, else 'N'."""
    labelled = assign_stratified_labels(
        rows,
        "control_group",
        {"Y": share},
        strata=strata,
        identity=identity,
        seed=seed,
        size_into=size_into,
    )
    return labelled.withColumn("control_group", F.coalesce("control_group", F.lit("N")))


def holdout_bucket(column: str) -> Column:
    """Return a bucket from 0 to 99 that depends only on the ID's string value.

    The bucket is the first 32 bits of the ID's MD5 modulo 100, so other systems can reproduce it.
    """
    digest = F.md5(F.col(column).cast("string"))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def global_holdout_flag(column: str, percent: int = 10) -> Column:
    """Return 'Y' for about `percent`% of IDs, else 'N'. The assignment is stable across runs."""
    return yes_no_flag(holdout_bucket(column) < percent)
