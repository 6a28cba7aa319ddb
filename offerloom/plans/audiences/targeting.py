"""Offer assignment and propensity ranking for marketable accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.campaigns import GOLDEN_AUDIENCE, TRAVEL
from offerloom.functions.rules import alias_columns
from offerloom.operators.audience import (
    Audience,
    ColumnSubsegments,
    filter_offer_eligible,
)
from offerloom.operators.copies import DUPLICATE_INDEX, number_duplicates
from offerloom.operators.offers import assign_offers, limit_flag, with_scores
from offerloom.operators.ordering import with_row_number
from offerloom.operators.summaries import contingency_table, value_range
from offerloom.plans.audiences.marketable import get_marketable_accounts
from offerloom.sources.schemas import ACCOUNT_ID
from offerloom.sources.warehouse import read_table, read_tables

SCORES_BEST_FIRST = (
    "y_sch_more_over_500",
    "y_sch_more_under_500",
    "y_sch_less",
    "y_sch_no",
)


def get_segmented_accounts(
    spark: SparkSession, source: str, audience: Audience
) -> DataFrame:
    """Return the audience's marketable accounts with segments assigned by `with_segments`."""
    return with_segments(
        spark, source, get_marketable_accounts(spark, source, audience.wash), audience
    )


def with_segments(
    spark: SparkSession, source: str, accounts: DataFrame, audience: Audience
) -> DataFrame:
    """Add `subseg` to each account, plus a threshold and offer if the audience has tiers."""
    if isinstance(audience.segments, ColumnSubsegments):
        return audience.segments.assign(accounts)
    return assign_offers(
        accounts,
        *read_tables(spark, source, "card_txn", "propensity_score"),
        audience.segments,
    )


def golden_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return one month of deduplicated shopping-card propensity scores, using each product's own model."""
    return GOLDEN_AUDIENCE.segments.scores.of(
        read_table(spark, source, "propensity_score")
    )


def golden_offers(spark: SparkSession, source: str) -> DataFrame:
    """Assign each marketable shopping-card account a tier, a threshold above its average spend, and a reward."""
    return get_segmented_accounts(spark, source, GOLDEN_AUDIENCE).select(
        ACCOUNT_ID,
        "crm_product",
        "crm_product_variant",
        "top_dealer_name",
        "creditlimit",
        F.col("measured_spend").alias("avg_amt"),
        "subseg",
        "raw_threshold",
        "threshold",
        "offer",
    )


def travel_offers(spark: SparkSession, source: str) -> DataFrame:
    """Assign each marketable travel-card account a tier, a threshold above its average international spend, and a reward."""
    return get_segmented_accounts(spark, source, TRAVEL).select(
        ACCOUNT_ID,
        F.col("spend").alias("intl_avg_q_amt"),
        "subseg",
        "threshold",
        "offer",
    )


def _audit_credit_limits(
    spark: SparkSession, source: str, audience: Audience
) -> DataFrame:
    eligible = filter_offer_eligible(get_segmented_accounts(spark, source, audience))
    flagged = eligible.withColumn("creditlimit_flag", limit_flag(audience.segments.cap))
    return contingency_table(flagged, ["subseg", "creditlimit_flag"])


def threshold_limit_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count uncapped shopping-card thresholds that exceed the credit limit or the cap, by tier."""
    return _audit_credit_limits(spark, source, GOLDEN_AUDIENCE)


def travel_limit_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count uncapped travel-card thresholds that exceed the credit limit or the cap, by tier."""
    return _audit_credit_limits(spark, source, TRAVEL)


def travel_tier_profile(
    spark: SparkSession, source: str, *, headroom: int = 1000
) -> DataFrame:
    """Profile each travel tier before sampling: opt-ins, accounts with open-to-buy >= `headroom`, and value ranges."""
    return (
        get_segmented_accounts(spark, source, TRAVEL)
        .groupBy("subseg", "offer")
        .agg(
            *alias_columns(
                accounts="count(*)",
                with_optins="sum(optin_eligible)",
                with_headroom=F.count_if(F.col("crm_otb_amt") >= headroom),
            ),
            *value_range("threshold", "threshold"),
            *value_range("crm_otb_amt", "otb"),
        )
    )


def propensity_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank the entire marketable base by propensity score, so a limited budget can target the top accounts first."""
    scored = with_scores(
        get_marketable_accounts(spark, source, GOLDEN_AUDIENCE.wash).select(ACCOUNT_ID),
        golden_scores(spark, source),
    )
    order_by = [*map(F.desc_nulls_last, SCORES_BEST_FIRST), ACCOUNT_ID, DUPLICATE_INDEX]
    return with_row_number(number_duplicates(scored), order_by).select(
        "position", ACCOUNT_ID, *SCORES_BEST_FIRST
    )
