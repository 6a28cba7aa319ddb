"""Marketable accounts for each campaign, and the number of accounts removed by each exclusion rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerloom.campaigns import GOLDEN_AUDIENCE, RATE_AUDIENCE, TRAVEL
from offerloom.operators.summaries import find_duplicate_keys
from offerloom.operators.wash import (
    OPT_INS,
    WashConfig,
    build_audience_base,
    count_flag_combinations,
    count_waterfall,
    passes_wash,
    filter_marketable,
    with_dropout_flag,
)
from offerloom.plans.findings import record_findings
from offerloom.sources.schemas import ACCOUNT_ID
from offerloom.sources.scratch import output_location
from offerloom.sources.tables import output_table
from offerloom.sources.warehouse import read_table, read_tables

WASH_FLAGS = (
    "inactive",
    "not_marketable",
    "missing_contact",
    "spam_ineligible",
    "low_otb",
    "optin_eligible",
)


def _load_audience_base(
    spark: SparkSession, source: str, wash: WashConfig
) -> DataFrame:
    account_tables = read_tables(
        spark, source, "account_details", "account_eligibility", "account_card"
    )
    return build_audience_base(
        wash,
        *account_tables,
        read_table(spark, source, "card_txn") if wash.activity else None,
    )


def get_washed_accounts(
    spark: SparkSession, source: str, wash: WashConfig
) -> DataFrame:
    """Return every account in the base population with its `dropout_flag`."""
    return with_dropout_flag(_load_audience_base(spark, source, wash), wash)


def get_marketable_accounts(
    spark: SparkSession, source: str, wash: WashConfig
) -> DataFrame:
    """Return the accounts that pass the wash."""
    return filter_marketable(_load_audience_base(spark, source, wash), wash)


def waterfall(spark: SparkSession, source: str, wash: WashConfig) -> DataFrame:
    """Return exclusion waterfall counts by product and rule."""
    return count_waterfall(get_washed_accounts(spark, source, wash))


def _publish_wash(
    spark: SparkSession,
    target: str | None,
    table: str,
    rows: DataFrame,
    wash: WashConfig,
) -> DataFrame:
    """Overwrite the table and report duplicate accounts that passed the wash, since they would be mailed twice."""
    target = output_location(spark, target)
    published = output_table(spark, target, table).replace(rows)
    record_findings(
        spark,
        target,
        table,
        {
            "repeated account": find_duplicate_keys(
                published.filter(passes_wash(wash)), ACCOUNT_ID
            )
        },
    )
    return published


def wash_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return shopping-card accounts with a 0/1 flag per exclusion, showing every reason an account is excluded."""
    return _load_audience_base(spark, source, GOLDEN_AUDIENCE.wash).select(
        ACCOUNT_ID, "crm_product", "creditlimit", "crm_otb_amt", *WASH_FLAGS
    )


def marketable_base(spark: SparkSession, source: str) -> DataFrame:
    """Return marketable shopping-card accounts with their contact details and opt-ins."""
    columns = [
        ACCOUNT_ID,
        "crm_product",
        "crm_product_variant",
        "first_name",
        "emailaddress",
        *OPT_INS,
        "crm_otb_amt",
    ]
    return get_marketable_accounts(spark, source, GOLDEN_AUDIENCE.wash).select(*columns)


def golden_wash(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Label each shopping-card account with its first matching exclusion, or as passed."""
    columns = [
        ACCOUNT_ID,
        "crm_product",
        "crm_product_variant",
        "top_dealer_name",
        "creditlimit",
        "crm_otb_amt",
    ]
    rows = get_washed_accounts(spark, source, GOLDEN_AUDIENCE.wash).select(
        *columns, "dropout_flag"
    )
    return _publish_wash(spark, target, "golden_wash", rows, GOLDEN_AUDIENCE.wash)


def travel_wash(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Label each travel-card account with its first matching exclusion. Opt-ins are informational only."""
    columns = [ACCOUNT_ID, "crm_otb_amt", *OPT_INS, "optin_eligible"]
    rows = get_washed_accounts(spark, source, TRAVEL.wash).select(
        *columns, "dropout_flag"
    )
    return _publish_wash(spark, target, "travel_wash", rows, TRAVEL.wash)


def rate_wash(spark: SparkSession, source: str) -> DataFrame:
    """Label each opted-in travel-card account with its first matching exclusion, such as no purchases in a year."""
    return get_washed_accounts(spark, source, RATE_AUDIENCE.wash).select(
        ACCOUNT_ID, "beco_grade", "non_transactor", "dropout_flag"
    )


def waterfall_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return shopping-card waterfall chart data: accounts excluded per rule, accounts passed and product totals."""
    return waterfall(spark, source, GOLDEN_AUDIENCE.wash)


def travel_waterfall_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return exclusion waterfall chart data for the travel campaign."""
    return waterfall(spark, source, TRAVEL.wash)


def rate_waterfall_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return exclusion waterfall chart data for the interest-rate campaign."""
    return waterfall(spark, source, RATE_AUDIENCE.wash)


def wash_rule_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count accounts per combination of exclusions, to show how many would be recovered by relaxing one rule."""
    return count_flag_combinations(
        *read_tables(spark, source, "account_details", "account_eligibility"),
        WASH_FLAGS,
    )
