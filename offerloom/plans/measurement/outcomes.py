"""Per-member campaign outcomes, derived from the transaction ledger and contact history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.campaigns import CAMPAIGN_PERIODS, REPORTS
from offerloom.functions.money import coalesce_zero
from offerloom.functions.rules import first_match, alias_columns, translate, yes_no_flag
from offerloom.operators.experiments import resolve_member_arms
from offerloom.operators.spend import aggregate_campaign_spend
from offerloom.sources.audiences import read_audience_members
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.warehouse import read_table, read_tables

BASELINE_DAYS = 90
FOLLOW_UP_DAYS = (30, 60, 90)
MEMBER_KEY = ["campaign_code", CUSTOMER_ID]


def _with_spend(members: DataFrame, transactions: DataFrame) -> DataFrame:
    accounts = members.withColumnRenamed(CUSTOMER_ID, ACCOUNT_ID)
    spend = aggregate_campaign_spend(
        transactions, CAMPAIGN_PERIODS, BASELINE_DAYS, FOLLOW_UP_DAYS, members=accounts
    )
    amounts = {
        column: coalesce_zero(column)
        for column in spend.drop("campaign_code", ACCOUNT_ID).columns
    }
    # The totals have at most one row per member, so a shuffle hash join is cheaper than a sort-merge join.
    totals = spend.withColumnRenamed(ACCOUNT_ID, CUSTOMER_ID).hint("shuffle_hash")
    return members.join(totals, MEMBER_KEY, "left").withColumns(amounts)


def _read_known_campaign_members(
    spark: SparkSession, source: str, published: str | None = None
) -> DataFrame:
    return read_audience_members(spark, source, published).filter(
        F.col("campaign_code").isin(*CAMPAIGN_PERIODS)
    )


def _aggregate_responses(contacts: DataFrame) -> DataFrame:
    """Flag, per campaign and customer, whether they `opened` an email and `activated` the offer during the campaign."""

    def is_in_campaign_period(timestamp_column: str) -> Column:
        return translate(
            "campaign_code",
            {
                code: period.has_time(timestamp_column)
                for code, period in CAMPAIGN_PERIODS.items()
            },
        )

    campaign_code = first_match(
        (report.campaign_code, report.program.matches()) for report in REPORTS
    )
    was_opened = (F.col("channel") == "email") & is_in_campaign_period(
        "first_opened_dt"
    )
    return (
        contacts.withColumn("campaign_code", campaign_code)
        .filter("campaign_code IS NOT NULL")
        .groupBy(*MEMBER_KEY)
        .agg(
            *alias_columns(
                opened=F.bool_or(was_opened),
                activated=F.bool_or(is_in_campaign_period("first_activated_dt")),
            )
        )
    )


def member_spend_windows(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each member's ledger purchases before, during and after their campaign."""
    return _with_spend(
        resolve_member_arms(_read_known_campaign_members(spark, source)),
        read_table(spark, source, "card_txn"),
    )


def member_outcomes(
    spark: SparkSession, source: str, *, published: str | None = None
) -> DataFrame:
    """Compute member spend and response flags from internal tables, to audit or replace the external system's results.

    A treated member qualifies for a reward by activating the offer and reaching their lowest threshold.
    Members come from the audiences in `published` if given, otherwise from the external system.
    """
    audience_members = _read_known_campaign_members(spark, source, published)
    transactions, contacts = read_tables(spark, source, "card_txn", "contact_history")
    members = _with_spend(
        resolve_member_arms(audience_members, threshold=F.min("threshold")),
        transactions,
    )
    return members.join(_aggregate_responses(contacts), MEMBER_KEY, "left").select(
        *MEMBER_KEY,
        "arm",
        "threshold",
        *alias_columns(
            spend_up_to_date="during_amt",
            **{
                f"spending_post{days}days": f"after{days}_amt"
                for days in FOLLOW_UP_DAYS
            },
            spend_or_not_flag=yes_no_flag("during_amt > 0"),
            spend_qualified_flag=yes_no_flag("during_amt >= threshold"),
            offer_activated_flag=yes_no_flag("activated"),
            email_opened_flag=yes_no_flag("opened"),
            offer_qualified_flag=yes_no_flag(
                "arm = 'treated' AND activated AND during_amt >= threshold"
            ),
        ),
    )
