"""Integrity checks for published audiences: value ranges, control group shares and duplicate customers.

If `published` is set, jobs read audiences from that location instead of those reported by the external system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.campaigns import AUDIENCES, GOLDEN_AUDIENCE
from offerloom.functions.dates import parse_date_strict
from offerloom.functions.rules import is_true, alias_columns, translate
from offerloom.functions.text import is_valid_member_id
from offerloom.operators.identity import with_identity_group
from offerloom.operators.joins import skew_join
from offerloom.operators.offers import THRESHOLD_CAP, THRESHOLD_STEP
from offerloom.operators.sampling import sample_size
from offerloom.operators.summaries import overlap_table, repeated_rows, value_range
from offerloom.sources.audiences import read_audience_members
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.warehouse import read_table, read_tables

IN_BOTH_GROUPS = "bool_or(control_group <=> 'Y') AND bool_or(control_group <=> 'N')"


def duplicate_customers(
    spark: SparkSession, source: str, *, published: str | None = None
) -> DataFrame:
    """Return all rows for customers duplicated within a campaign, flagging those in both treatment and control."""
    key_columns = ["campaign_code", CUSTOMER_ID]
    detail_columns = ["seg", "subseg", "threshold", "offer", "control_group"]
    members_df = read_audience_members(spark, source, published)
    duplicates_df = repeated_rows(
        members_df, *key_columns, in_both_groups=F.expr(IN_BOTH_GROUPS)
    )
    return duplicates_df.select(
        *key_columns, "dupe_count", "in_both_groups", *detail_columns
    )


def audience_value_checks(
    spark: SparkSession, source: str, *, published: str | None = None
) -> DataFrame:
    """Profile each audience: row count, unassigned rows, invalid thresholds and dates, and open-to-buy range."""
    members_df = read_audience_members(spark, source, published)
    card_df = read_table(spark, source, "account_card")
    open_to_buy_df = card_df.select(F.col(ACCOUNT_ID).alias(CUSTOMER_ID), "crm_otb_amt")
    flagged_df = members_df.withColumn(
        "dated",
        is_true(
            parse_date_strict("campaign_start_date")
            <= parse_date_strict("campaign_end_date")
        ),
    )
    min_threshold, max_threshold, null_threshold_count = value_range(
        "threshold", "threshold"
    )
    return (
        skew_join(flagged_df, open_to_buy_df, [CUSTOMER_ID], "left")
        .groupBy("campaign_code")
        .agg(
            *alias_columns(
                row_count="count(*)",
                no_seg="count_if(seg IS NULL)",
                no_subseg="count_if(subseg IS NULL)",
            ),
            null_threshold_count,
            min_threshold,
            max_threshold,
            *alias_columns(
                bad_threshold=f"count_if(threshold > {THRESHOLD_CAP} OR threshold % {THRESHOLD_STEP} != 0)",
                bad_dates="count_if(NOT dated)",
            ),
            *value_range("crm_otb_amt", "otb"),
            *alias_columns(otb_under_1000="count_if(crm_otb_amt < 1000)"),
        )
    )


def control_share_check(
    spark: SparkSession, source: str, *, published: str | None = None
) -> DataFrame:
    """Compare actual and planned control group sizes for each stratum of the published audiences."""
    strata = {
        audience.campaign_id: F.col(*audience.control_strata) for audience in AUDIENCES
    }
    planned_sizes = {
        audience.campaign_id: sample_size("n", audience.control_share)
        for audience in AUDIENCES
    }
    return (
        read_audience_members(spark, source, published)
        .filter(F.col("campaign_code").isin(*strata) & is_valid_member_id())
        .groupBy("campaign_code", translate("campaign_code", strata).alias("stratum"))
        .agg(
            *alias_columns(
                n="count(*)",
                controls="count_if(control_group = 'Y')",
                invalid=F.count_if(~is_true("control_group IN ('Y', 'N')")),
            )
        )
        .withColumn("planned", translate("campaign_code", planned_sizes))
        .withColumns(
            {
                "gap": F.expr("controls - planned"),
                "control_share": F.expr("controls / n"),
            }
        )
    )


def audience_overlap(
    spark: SparkSession, source: str, *, published: str | None = None
) -> DataFrame:
    """Measure customer overlap between the groups of each campaign pair. Treatment elsewhere contaminates a control group."""
    members_df = read_audience_members(spark, source, published).filter(
        F.col("control_group").isin("Y", "N") & is_valid_member_id()
    )
    return (
        overlap_table(members_df, CUSTOMER_ID, ["campaign_code", "control_group"])
        .filter("a.campaign_code < b.campaign_code")
        .selectExpr(
            "a.campaign_code AS campaign_a",
            "a.control_group AS control_a",
            "b.campaign_code AS campaign_b",
            "b.control_group AS control_b",
            "size_a",
            "size_b",
            "shared",
            "shared / (size_a + size_b - shared) AS jaccard",
        )
    )


def customer_identity_groups(
    spark: SparkSession, source: str, *, campaign: str = GOLDEN_AUDIENCE.campaign_id
) -> DataFrame:
    """Group accounts by person, and flag people with accounts in both the campaign's treatment and control groups."""
    card_df, members_df = read_tables(
        spark, source, "account_card", "campaign_attribute"
    )
    assignments_df = (
        members_df.filter(F.col("campaign_code") == campaign)
        .groupBy(F.col(CUSTOMER_ID).alias(ACCOUNT_ID))
        .agg(
            *alias_columns(
                held_out="bool_or(control_group = 'Y')",
                treated="bool_or(control_group = 'N')",
            )
        )
    )
    accounts_df = with_identity_group(
        card_df, ACCOUNT_ID, "customer_master_id", "clv_customer_id", into="person"
    )
    identity_groups_df = (
        accounts_df.join(assignments_df, ACCOUNT_ID, "left")
        .groupBy("person")
        .agg(
            *alias_columns(
                group_id=F.min(ACCOUNT_ID),
                group_size="count(*)",
                mixed_holdout=is_true("bool_or(held_out) AND bool_or(treated)"),
            )
        )
    )
    return skew_join(accounts_df, identity_groups_df, ["person"]).drop("person")
