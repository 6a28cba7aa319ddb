"""Spend distributions across accounts, merchants and propensity scores."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.campaigns import GOLDEN_AUDIENCE
from offerloom.functions.dates import Period, as_date, month_label
from offerloom.functions.money import sum_where
from offerloom.functions.rules import any_of, first_match, alias_columns
from offerloom.operators.joins import union_by_name
from offerloom.operators.ordering import with_row_number
from offerloom.operators.spend import (
    PurchaseFilter,
    deduplicate_transactions,
    monthly_average,
    window_spend,
)
from offerloom.operators.summaries import frequencies, share_within
from offerloom.sources.schemas import ACCOUNT_ID
from offerloom.sources.warehouse import read_table, read_tables

BEFORE_CAMPAIGN = GOLDEN_AUDIENCE.segments.purchases.period
AFTER_CAMPAIGN = Period("2023-12-01", "2024-05-31")
NO_SPEND_TIER = 4

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A sketch tracking k items overcounts by at most 3.5 / k of all purchases and never undercounts. Tracking this
# many items per merchant that could qualify bounds the error at 7% of the requested share.
TRACKED_PER_QUALIFIER = 50
MAX_SKETCH_SIZE = 1_000_000
SKETCHES_PER_MERGE = 1_000


def approx_spend_quantiles(
    spark: SparkSession,
    source: str,
    *,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of average monthly account spend per ledger, for setting tier cut-offs and the cap."""
    transactions = read_table(spark, source, "card_txn").dropna(
        subset=[ACCOUNT_ID, "orgnbr"]
    )
    quantiles = F.percentile_approx(
        "avg_amt", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        window_spend(transactions, PurchaseFilter(BEFORE_CAMPAIGN))
        .groupBy("orgnbr")
        .agg(
            *alias_columns(
                accounts="count(*)",
                avg_amt=quantiles,
                percentile=F.lit(list(percentiles)),
            )
        )
        .select("orgnbr", "accounts", F.inline(F.arrays_zip("percentile", "avg_amt")))
        .select("orgnbr", "percentile", "accounts", "avg_amt")
    )


def approx_frequent_merchants(
    spark: SparkSession, source: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find merchants with at least `min_share` of all purchases, as candidates for partner offers.

    Merchant names are free text with a very long tail, so each task keeps a top-k sketch sized by `min_share`
    instead of a count per name. Merchants just below the threshold may appear as false positives. Falls
    back to exact counts when the required sketch would exceed Spark's maximum size.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, not {min_share}")
    sketch_size = math.ceil(TRACKED_PER_QUALIFIER / min_share)
    top_k = math.ceil(2 / min_share)
    meets_min_share = F.col("purchases") / F.col("total_purchases") >= min_share
    purchases = (
        PurchaseFilter()
        .of(read_table(spark, source, "card_txn"))
        .filter("crm_merchant IS NOT NULL")
    )
    if sketch_size > MAX_SKETCH_SIZE:
        counts = frequencies(purchases, "crm_merchant", into="purchases")
        return counts.withColumn(
            "total_purchases", F.lit(purchases.count() or None).cast("long")
        ).filter(meets_min_share)
    return (
        purchases.select(
            "crm_merchant",
            F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("part"),
        )
        .groupBy("part")
        .agg(
            *alias_columns(
                sketch=f"approx_top_k_accumulate(crm_merchant, {sketch_size})",
                rows="count(*)",
            )
        )
        # Group by a constant so that empty input yields no rows: Spark cannot combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            *alias_columns(
                sketch=f"approx_top_k_combine(sketch, {sketch_size})",
                total_purchases="sum(rows)",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (crm_merchant, purchases)",
            "total_purchases",
        )
        .filter(meets_min_share)
    )


def _spend_tier(avg_col: str) -> Column:
    return first_match(
        [(1, f"{avg_col} >= 2000"), (2, f"{avg_col} > 1000"), (3, f"{avg_col} > 0")],
        NO_SPEND_TIER,
    )


def spend_tier_migration(spark: SparkSession, source: str) -> DataFrame:
    """Build the transition matrix of accounts between spend tiers before and after the spend-and-get campaign."""
    details, transactions = read_tables(spark, source, "account_details", "card_txn")
    periods = {"tier_before": BEFORE_CAMPAIGN, "tier_after": AFTER_CAMPAIGN}
    averages = (
        PurchaseFilter()
        .of(transactions)
        .filter(any_of(period.has_day("trandate") for period in periods.values()))
        .groupBy(ACCOUNT_ID)
        .agg(
            *[
                monthly_average(period, period.has_day("trandate")).alias(name)
                for name, period in periods.items()
            ]
        )
    )
    tiers = details.join(averages, ACCOUNT_ID, "left").select(
        *[_spend_tier(name).alias(name) for name in periods]
    )
    all_tiers = F.explode(F.sequence(F.lit(1), F.lit(NO_SPEND_TIER)))
    tier_pairs = (
        spark.range(1)
        .select(all_tiers.alias("tier_before"))
        .withColumn("tier_after", all_tiers)
    )
    return (
        union_by_name([tier_pairs, frequencies(tiers, *periods)])
        .groupBy(*periods)
        .agg(F.zeroifnull(F.sum("n")).alias("accounts"))
        .withColumn("share", share_within("accounts", "tier_before"))
    )


def score_decile_response(
    spark: SparkSession,
    source: str,
    *,
    month: date | str = date(2022, 11, 1),
    rise: int = 500,
) -> DataFrame:
    """Return the share of accounts whose spend rose by more than `rise` the next month, per model and score decile."""
    scores, transactions = read_tables(spark, source, "propensity_score", "card_txn")
    scored_month, next_month = (
        Period.of_months(as_date(month), offset, 1) for offset in (0, 1)
    )
    max_scores = (
        scores.filter(
            (F.col("year_month") == month_label(scored_month.start))
            & F.col(ACCOUNT_ID).isNotNull()
        )
        .filter("y_sch_more_over_500 BETWEEN 0 AND 1")
        .groupBy("score_model", ACCOUNT_ID)
        .agg(F.max("y_sch_more_over_500").alias("score"))
    )
    ranked = with_row_number(
        max_scores,
        [F.desc("score"), ACCOUNT_ID],
        within=["score_model"],
        size_into="scored",
    )
    purchases = PurchaseFilter(Period(scored_month.start, next_month.end)).of(
        transactions
    )
    spend_change = sum_where(next_month.has_day("trandate")) - sum_where(
        scored_month.has_day("trandate")
    )
    responses = (
        deduplicate_transactions(purchases, "trandate", "crm_amt_net")
        .groupBy(ACCOUNT_ID)
        .agg((spend_change > rise).alias("responded"))
    )
    return (
        ranked.join(responses.filter("responded"), ACCOUNT_ID, "left")
        .groupBy(
            "score_model", F.expr("int(10 * (position - 1) div scored + 1) AS decile")
        )
        .agg(
            *alias_columns(
                accounts="count(*)",
                mean_score="avg(score)",
                responders="count(responded)",
            )
        )
        .withColumn("response_rate", F.expr("responders / accounts"))
    )
