"""Per-account spend metrics used by the campaigns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.campaigns import GOLDEN_AUDIENCE, TRAVEL
from offerloom.functions.dates import Period
from offerloom.functions.rules import alias_columns
from offerloom.operators.spend import (
    PurchaseFilter,
    build_purchase_features,
    quarterly_spend,
    window_spend,
)
from offerloom.sources.schemas import ACCOUNT_ID
from offerloom.sources.warehouse import read_table

HALF_YEAR = GOLDEN_AUDIENCE.segments.purchases
TRAVEL_YEAR = TRAVEL.segments.purchases

CUBE_DIMENSIONS = (
    ACCOUNT_ID,
    "tran_year_mth",
    "intl_label",
    "mcc_group",
    "if_intl_spend_online",
    "if_intl_spend_other",
    "mobilewallet_flag",
)


def trailing_spend(
    spark: SparkSession,
    source: str,
    *,
    start: date | str = HALF_YEAR.period.start,
    end: date | str = HALF_YEAR.period.end,
    ledgers: Sequence[int] = HALF_YEAR.ledgers,
) -> DataFrame:
    """Aggregate spend per account and ledger for the six months before a campaign, with the active-month average."""
    return window_spend(
        read_table(spark, source, "card_txn"),
        PurchaseFilter(Period(start, end), tuple(ledgers)),
    )


def quarterly_international_spend(
    spark: SparkSession,
    source: str,
    *,
    start: date | str = TRAVEL_YEAR.period.start,
    end: date | str = TRAVEL_YEAR.period.end,
    ledgers: Sequence[int] = TRAVEL_YEAR.ledgers,
) -> DataFrame:
    """Return average monthly spend per travel-card account: overall, international, and international by quarter."""
    return quarterly_spend(
        read_table(spark, source, "card_txn"),
        PurchaseFilter(Period(start, end), tuple(ledgers)),
    )


def transaction_features(spark: SparkSession, source: str) -> DataFrame:
    """Return a year of travel-card purchases with month, recency, location and payment method features."""
    return build_purchase_features(read_table(spark, source, "card_txn"), TRAVEL_YEAR)


def international_spend_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly travel-card spend by account, merchant group and payment method, for travel analyses."""
    quarter = F.expr("concat('Q', (int(right(tran_year_mth, 2)) + 2) div 3)")
    return (
        transaction_features(spark, source)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*alias_columns(txn_amt="sum(crm_amt_net)", txn_cnt="count(*)"))
        .select(*CUBE_DIMENSIONS, quarter.alias("quarter"), "txn_amt", "txn_cnt")
    )
