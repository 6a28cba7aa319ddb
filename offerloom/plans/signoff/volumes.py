"""Frequency tables and chart data for audiences.

Each job reads either the members reported by the external system or the audiences in the `published` target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.campaigns import GOLDEN_AUDIENCE, TRAVEL
from offerloom.functions.rules import flag, alias_columns
from offerloom.functions.text import format_thousands
from offerloom.operators.offers import THRESHOLD_BANDS, threshold_band
from offerloom.operators.summaries import contingency_table, frequencies, share_within
from offerloom.operators.wash import (
    BOTH_OPT_INS,
    CONSENT_FLAGS,
    OPT_INS,
    with_consent_flags,
)
from offerloom.sources.audiences import read_audience_members
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.warehouse import read_table


def count_cells(members: DataFrame) -> DataFrame:
    return contingency_table(
        members, ["subseg", "seg", "control_group"], within=["campaign_code"]
    )


def count_leads(members: DataFrame) -> DataFrame:
    group_counts = alias_columns(
        treated_num="count_if(control_group = 'N')",
        control_num="count_if(control_group = 'Y')",
    )
    return (
        members.groupBy("campaign_code", "crm_product", "seg", "subseg", "offer")
        .agg(F.count("*").alias("num"), *group_counts)
        .withColumn("num_leads", format_thousands("treated_num"))
        .withColumn(
            "product_share", share_within("num", "campaign_code", "crm_product")
        )
    )


def count_optins(members: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Count treated rows by campaign and both opt-in columns. A row counts once per matching consent row."""
    treated = members.filter("control_group = 'N'").withColumnRenamed(
        CUSTOMER_ID, ACCOUNT_ID
    )
    # Both sides may have duplicate join keys, so pre-aggregate each side and multiply the counts.
    member_counts = frequencies(treated, "campaign_code", ACCOUNT_ID, into="listings")
    consent_counts = frequencies(eligibility, ACCOUNT_ID, *OPT_INS, into="consents")
    return (
        member_counts.join(consent_counts, ACCOUNT_ID, "left")
        .groupBy("campaign_code", *OPT_INS)
        .agg(F.expr("sum(listings * coalesce(consents, 1))").alias("num"))
        .withColumns(
            {"num_leads": format_thousands("num"), "optin_eligible": flag(BOTH_OPT_INS)}
        )
    )


def audience_contingency(
    spark: SparkSession, source: str, *, published: str | None = None
) -> DataFrame:
    """Count members by sub-segment, arm and control group per campaign. An empty cell indicates a faulty split."""
    return count_cells(read_audience_members(spark, source, published))


def threshold_band_table(
    spark: SparkSession, source: str, *, published: str | None = None
) -> DataFrame:
    """Count members by sub-segment and offer, with one column per spend threshold band."""
    members = read_audience_members(spark, source, published).filter(
        "threshold IS NOT NULL"
    )
    band_counts = {
        band.column: F.count_if(F.col("band") == band.label) for band in THRESHOLD_BANDS
    }
    banded = members.withColumn("band", threshold_band())
    return contingency_table(
        banded, ["subseg", "offer"], within=["campaign_code"], counts=band_counts
    )


def threshold_band_shares(
    spark: SparkSession, source: str, *, published: str | None = None
) -> DataFrame:
    """Return each threshold band's share of its sub-segment, for a 100% stacked bar chart."""
    members = read_audience_members(spark, source, published)
    has_thresholds = F.col("campaign_code").isin(
        GOLDEN_AUDIENCE.campaign_id, TRAVEL.campaign_id
    )
    banded = (members if published else members.filter(has_thresholds)).withColumn(
        "threshold_range", threshold_band()
    )
    counts = frequencies(
        banded, "campaign_code", "subseg", "threshold_range", into="num"
    )
    return counts.withColumn("share", share_within("num", "campaign_code", "subseg"))


def lead_counts(
    spark: SparkSession, source: str, *, published: str | None = None
) -> DataFrame:
    """Count members by product, arm, sub-segment and offer, with the treated count as a chart label."""
    return count_leads(read_audience_members(spark, source, published))


def optin_reconciliation(
    spark: SparkSession,
    source: str,
    *,
    campaign: str = TRAVEL.campaign_id,
    published: str | None = None,
) -> DataFrame:
    """Count treated members by their two opt-in values. The mailing platform requires both opt-ins to send."""
    members = read_audience_members(spark, source, published).filter(
        F.col("campaign_code") == campaign
    )
    return count_optins(members, read_table(spark, source, "account_eligibility")).drop(
        "campaign_code"
    )


def consent_flag_check(spark: SparkSession, source: str) -> DataFrame:
    """List each combination of consent values in the feed with its derived flags, to catch incorrect mappings."""
    eligibility = read_table(spark, source, "account_eligibility")
    consent_columns = ["marketable_cards_flag", "dns_digital_flag", *OPT_INS]
    return with_consent_flags(frequencies(eligibility, *consent_columns)).select(
        *consent_columns, *CONSENT_FLAGS, "n"
    )
