"""Incremental spend (lift) of treated members relative to the control group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.campaigns import CAMPAIGN_REPORTS, GOLDEN_AUDIENCE
from offerloom.functions.rules import alias_columns
from offerloom.operators.engagement import SPEND_RESULT_COLUMNS
from offerloom.operators.experiments import (
    GROUP_METRICS,
    bootstrap_lift,
    compare_groups,
    compute_covariate_adjusted_lift,
    distinct_results,
)
from offerloom.operators.joins import skew_join
from offerloom.operators.raking import rake
from offerloom.operators.sampling import DEFAULT_SEED
from offerloom.plans.measurement.outcomes import member_spend_windows
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.warehouse import read_table


def _read_distinct_results(spark: SparkSession, source: str) -> DataFrame:
    return distinct_results(read_table(spark, source, "campaign_attribute"))


def _compute_lift_by(results: DataFrame, group_column: str) -> DataFrame:
    group_keys = ["campaign_code", group_column]
    amounts = results.unpivot(
        [*group_keys, "treated"], list(SPEND_RESULT_COLUMNS), "metric", "amount"
    )
    return compare_groups(amounts, [*group_keys, "metric"], "amount").selectExpr(
        *group_keys,
        "metric",
        *GROUP_METRICS,
        "lift",
        "lift * n_treated AS incremental_spend",
        "std_error",
    )


def campaign_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compute spend lift and standard errors per sub-segment, during the campaign and 30, 60 and 90 days after."""
    return _compute_lift_by(_read_distinct_results(spark, source), "subseg")


def arm_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compute spend lift (treated minus control) per arm, to identify the best-performing offer variant."""
    return _compute_lift_by(_read_distinct_results(spark, source), "seg")


def lift_bootstrap_interval(
    spark: SparkSession, source: str, *, resamples: int = 2000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each campaign's 30-day lift.

    Spend is too skewed to rely on an analytic interval alone.
    """
    return bootstrap_lift(
        _read_distinct_results(spark, source),
        "campaign_code",
        "spending_post30days",
        resamples,
        seed,
    )


def _get_comparable_members(spark: SparkSession, source: str) -> DataFrame:
    members = member_spend_windows(spark, source).filter("arm != 'unclear'")
    return members.withColumn("treated", F.col("arm") == "treated")


def control_balance(spark: SparkSession, source: str) -> DataFrame:
    """Compare the baseline spend of treated and control members. An absolute `std_diff` above 0.1 needs adjustment."""
    group_keys = ["campaign_code", "crm_product"]
    products = read_table(spark, source, "account_card").select(
        F.col(ACCOUNT_ID).alias(CUSTOMER_ID), "crm_product"
    )
    members = _get_comparable_members(spark, source).join(products, CUSTOMER_ID, "left")
    std_diff = "try_divide(mean_treated - mean_control, sqrt((variance_treated + variance_control) / 2))"
    return compare_groups(members, group_keys, "before_amt").select(
        *group_keys, *GROUP_METRICS, *alias_columns(std_diff=std_diff)
    )


def baseline_adjusted_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compute each campaign's lift in ledger spend, adjusting for pre-campaign spend as a covariate."""
    return compute_covariate_adjusted_lift(
        _get_comparable_members(spark, source),
        ["campaign_code"],
        "during_amt",
        "before_amt",
    )


def control_reweighting(
    spark: SparkSession,
    source: str,
    *,
    campaign: str = GOLDEN_AUDIENCE.campaign_id,
    passes: int = 50,
) -> DataFrame:
    """Compute raking weights that match a campaign's control group to the treated members actually reached.

    The mailer's opt-in filters apply only to the treated group, so an unweighted comparison is biased.
    """
    report = CAMPAIGN_REPORTS[campaign]
    factors = ["crm_product", "crm_product_variant", "subseg"]
    recipients = (
        read_table(spark, source, "contact_history")
        .filter(
            (F.col("marketing_program") == report.program.name)
            & F.col("sent_dt").isNotNull()
        )
        .select(CUSTOMER_ID, F.lit(True).alias("sent"))
        .distinct()
    )
    members = _read_distinct_results(spark, source).filter(
        F.col("campaign_code") == report.campaign_code
    )
    cell_counts = (
        skew_join(members, recipients, [CUSTOMER_ID], "left")
        .groupBy(*factors)
        .agg(
            *alias_columns(
                controls="count_if(NOT treated)", reached="count_if(treated AND sent)"
            )
        )
    )
    return rake(
        cell_counts, factors, size="controls", goal="reached", passes=passes
    ).filter("controls > 0")
