"""Analyses of historical results for planning future campaigns."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.rules import alias_columns
from offerloom.operators.experiments import compare_groups, distinct_results
from offerloom.operators.joins import skew_join
from offerloom.operators.offers import threshold_band
from offerloom.plans.measurement.accounting import reward_cost
from offerloom.sources.warehouse import read_table

CAMPAIGN_SPEND = "spend_up_to_date"


def control_size_plan(
    spark: SparkSession,
    source: str,
    *,
    percents: Sequence[int] = (5, 10, 20, 30, 40, 50),
    significance: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Compute the minimum detectable effect on spend for each campaign and control group size.

    `detectable_lift` is the smallest lift a two-sided test detects at the given `significance` and `power`.
    """
    z_multiplier = NormalDist().inv_cdf(1 - significance / 2) + NormalDist().inv_cdf(
        power
    )
    std_error = F.expr(
        "sqrt(try_divide(variance, controls) + try_divide(variance, members - controls))"
    )
    return (
        distinct_results(read_table(spark, source, "campaign_attribute"))
        .withColumn("spend", F.col(CAMPAIGN_SPEND).cast("double"))
        .groupBy("campaign_code")
        .agg(
            *alias_columns(
                members="count(spend)",
                mean_spend="avg(spend)",
                variance="var_samp(spend)",
            )
        )
        .withColumn("control_percent", F.explode(F.lit(list(percents))))
        .withColumn("controls", F.expr("members * control_percent div 100"))
        .withColumn("detectable_lift", z_multiplier * std_error)
        .select(
            "campaign_code",
            "control_percent",
            "members",
            "controls",
            "mean_spend",
            "detectable_lift",
        )
    )


def threshold_attainment(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of treated and control members who reached their spend threshold, per threshold band.

    Controls never saw the offer, so their rate estimates how often rewards are paid for non-incremental spend.
    """
    group_keys = ["campaign_code", "threshold_range"]
    reached_threshold = (F.col(CAMPAIGN_SPEND) >= F.col("threshold")).cast("int")
    members = (
        distinct_results(read_table(spark, source, "campaign_attribute"))
        .dropna(subset=["threshold", CAMPAIGN_SPEND])
        .withColumns(
            {"threshold_range": threshold_band(), "reached": reached_threshold}
        )
    )
    return compare_groups(members, group_keys, "reached").select(
        *group_keys,
        "n_treated",
        "n_control",
        *alias_columns(treated_rate="mean_treated", control_rate="mean_control"),
        "lift",
    )


def reward_return(spark: SparkSession, source: str) -> DataFrame:
    """Compute each tier's incremental spend during the campaign per unit of reward cost."""
    tier_keys = ["campaign_code", "subseg"]
    costs = (
        reward_cost(spark, source)
        .groupBy(*tier_keys)
        .agg(*alias_columns(rewarded="sum(rewarded)", cost="sum(cost)"))
    )
    lifts = compare_groups(
        distinct_results(read_table(spark, source, "campaign_attribute")),
        tier_keys,
        CAMPAIGN_SPEND,
    )
    incremental_spend = lifts.selectExpr(
        *tier_keys, "lift * n_treated AS incremental_spend"
    )
    tiers = skew_join(costs, incremental_spend, tier_keys, match_nulls=True)
    return tiers.withColumn("spend_per_cost", F.try_divide("incremental_spend", "cost"))
