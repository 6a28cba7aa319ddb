"""Compare treatment and control groups, identified by the boolean column `treated`."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.rules import first_match, is_true, alias_columns
from offerloom.functions.text import is_valid_member_id
from offerloom.operators.sampling import sampling_hash
from offerloom.sources.schemas import CUSTOMER_ID

GROUPS = {"treated": True, "control": False}
GROUP_METRICS = ("n_treated", "n_control", "mean_treated", "mean_control")

# Amounts are resampled in slices, bucketed by range and then by cents modulo STRIPES. This bounds the
# slice size and spreads the skewed range of small amounts across several tasks.
CENTS_PER_SLICE = 50_000
STRIPES = 17
DRAW_BATCH_SIZE = 2_000_000


def resolve_member_arms(attributes: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per campaign and valid member, with `arm` 'treated', 'control' or 'unclear' if their rows conflict.

    `extra_aggs` are additional aggregates over each member's rows.
    """

    def all_have_status(status: str) -> Column:
        return F.bool_and(is_true(F.col("control_group") == status))

    arm = first_match(
        [("control", all_have_status("Y")), ("treated", all_have_status("N"))],
        "unclear",
    )
    return (
        attributes.filter(is_valid_member_id())
        .groupBy("campaign_code", CUSTOMER_ID)
        .agg(*alias_columns(arm=arm, **extra_aggs))
    )


def distinct_results(attributes: DataFrame) -> DataFrame:
    """Deduplicate the reported results of valid treatment and control members, and add the `treated` flag."""
    deduplicated_df = attributes.filter(
        is_valid_member_id() & F.col("control_group").isin("N", "Y")
    ).distinct()
    return deduplicated_df.withColumn("treated", F.col("control_group") == "N")


def _value_if_group(treated: bool, column: str) -> Column:
    return F.when(F.col("treated") == treated, F.col(column))


def _exact_mean(values: Column) -> Column:
    """Return a mean aggregate that sums amounts exactly, so the result does not depend on row order."""
    return F.try_divide(F.sum(values).cast("double"), F.count(values))


def compare_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the count (`n_`), `mean_` and sample `variance_` of non-null values for `treated` and `control`.

    `lift` is the difference in means and `std_error` is its standard error. `extra_aggs` are additional aggregates.
    """
    agg_funcs = {"n": F.count, "mean": _exact_mean, "variance": F.var_samp}
    group_stats = df.groupBy(*group_cols).agg(
        *[
            agg_func(_value_if_group(treated, value_col)).alias(f"{metric}_{group}")
            for metric, agg_func in agg_funcs.items()
            for group, treated in GROUPS.items()
        ],
        *extra_aggs,
    )
    std_error = "sqrt(try_divide(variance_treated, n_treated) + try_divide(variance_control, n_control))"
    return group_stats.select(
        "*", *alias_columns(lift="mean_treated - mean_control", std_error=std_error)
    )


def compute_covariate_adjusted_lift(
    df: DataFrame, group_cols: Sequence[str], outcome_col: str, covariate_col: str
) -> DataFrame:
    """Compute the raw lift in `outcome_col`, and the lift regression-adjusted for `covariate_col` with its standard error.

    The mean and variance of the adjusted outcome are derived from each group's moments, so a single
    pass is enough even though the slope is known only after aggregation.
    """

    def compute_moments(treated: bool) -> Column:
        x = _value_if_group(treated, covariate_col)
        y = _value_if_group(treated, outcome_col)
        return F.struct(
            *alias_columns(
                n=F.count(y),
                x=_exact_mean(x),
                y=_exact_mean(y),
                xx=F.var_samp(x),
                xy=F.covar_samp(x, y),
                yy=F.var_samp(y),
            )
        )

    def variance_of_mean(group: str) -> Column:
        variance = F.expr(
            f"{group}.yy - 2 * slope * {group}.xy + slope * slope * {group}.xx"
        )
        return F.try_divide(
            F.when(variance < 0, 0.0).otherwise(variance), F.col(f"{group}.n")
        )

    slope = F.zeroifnull(
        F.try_divide(F.covar_pop(covariate_col, outcome_col), F.var_pop(covariate_col))
    )
    return (
        df.groupBy(*group_cols)
        .agg(
            *alias_columns(
                slope=slope, t=compute_moments(True), c=compute_moments(False)
            )
        )
        .select(
            *group_cols,
            *alias_columns(
                n_treated="t.n",
                n_control="c.n",
                slope="slope",
                raw_lift="t.y - c.y",
                adjusted_lift="t.y - c.y - slope * (t.x - c.x)",
                std_error=F.sqrt(variance_of_mean("t") + variance_of_mean("c")),
            ),
        )
    )


def bootstrap_lift(
    df: DataFrame,
    group_col: str,
    amount_col: str,
    num_resamples: int,
    seed: int,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Return group sizes, the `lift` in `amount_col`, `ci_low` and `ci_high` per `group_col` value that has both groups.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight per resample, so k rows with the same
    amount get a combined Poisson(k) weight. Cost therefore scales with the number of distinct amounts
    rather than rows, and tasks run independently. Resample 0 is the original data.
    """

    def resample_slice(slice_table: pa.Table) -> pa.Table:
        slice_table = slice_table.sort_by("cents")
        cents = slice_table["cents"].to_numpy().astype(float)
        counts = slice_table["n"].to_numpy()
        rng = np.random.default_rng(slice_table["ticket"][0].as_py() % 2**64)
        sizes = [counts.sum(keepdims=True)]
        totals = [counts[None, :] @ cents]
        batch_size = max(1, DRAW_BATCH_SIZE // len(counts))
        for offset in range(0, num_resamples, batch_size):
            weights = rng.poisson(
                counts, (min(batch_size, num_resamples - offset), len(counts))
            )
            sizes.append(weights.sum(axis=1))
            totals.append(weights @ cents)
        resample_ids = np.arange(num_resamples + 1)
        group_keys = slice_table.select([group_col, "treated"]).take(
            np.zeros_like(resample_ids)
        )
        result_arrays = [resample_ids, np.concatenate(sizes), np.concatenate(totals)]
        return pa.table(
            [*group_keys.columns, *result_arrays],
            names=[group_col, "treated", "resample", "n", "cents"],
        )

    stripe_expr = f"pmod(cents, {STRIPES})"
    amount_counts = (
        df.filter(F.col(amount_col).isNotNull())
        .groupBy(
            group_col,
            "treated",
            (F.col(amount_col) * 100).cast("bigint").alias("cents"),
        )
        .agg(F.count("*").alias("n"))
        .withColumn(
            "slice",
            F.expr(
                f"floor(cents / {STRIPES * CENTS_PER_SLICE}) * {STRIPES} + {stripe_expr}"
            ),
        )
        .withColumn(
            "ticket", sampling_hash([group_col, "treated", "slice"], seed, "bootstrap")
        )
    )
    output_schema = f"{group_col} {dict(df.dtypes)[group_col]}, treated boolean, resample bigint, n bigint, cents double"
    # Slices are small but CPU-intensive, so set the partition count to stop AQE coalescing them into one task.
    num_partitions = max(df.sparkSession.sparkContext.defaultParallelism, STRIPES)
    ci_bounds = F.percentile(
        F.expr("if(resample > 0, lift, NULL)"),
        [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
    )
    return (
        amount_counts.repartition(num_partitions, group_col, "treated", "slice")
        .groupBy(group_col, "treated", "slice")
        .applyInArrow(resample_slice, output_schema)
        .groupBy(group_col, "resample")
        .agg(
            *[
                F.sum(F.when(F.col("treated") == treated, F.col(metric))).alias(
                    f"{metric}_{group}"
                )
                for metric in ("n", "cents")
                for group, treated in GROUPS.items()
            ]
        )
        .filter("n_treated > 0 AND n_control > 0")
        .withColumn(
            "lift",
            F.expr("(cents_treated / n_treated - cents_control / n_control) / 100"),
        )
        .groupBy(group_col)
        .agg(
            *[
                F.min_by(metric, "resample").alias(metric)
                for metric in ("n_treated", "n_control", "lift")
            ],
            *alias_columns(ci_low=ci_bounds[0], ci_high=ci_bounds[1]),
        )
    )
