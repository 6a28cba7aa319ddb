"""Point-in-time account features, computed only from data dated before the cutoff date.

`cutoffs` maps a name, such as a campaign code, to a cutoff date. All cutoffs share one scan of the events.
Features are SQL expressions over the aggregates; the classifier treats null features as 0.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.dates import Period, add_months, date_literal, cast_to_date
from offerloom.functions.money import sum_where
from offerloom.functions.rules import alias_columns, translate
from offerloom.operators.spend import (
    PurchaseFilter,
    deduplicate_transactions,
    explode_periods,
)
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID

HISTORY_DAYS = 365
PRODUCTS = ("SHOP", "FLEX", "FLEXNZ", "ROAM", "STORE")

ACCOUNT_FEATURES = (
    *[f"crm_product = '{product}'" for product in PRODUCTS],
    "log1p(greatest(datediff(cut_day, open_dt), 0))",
    "datediff(cut_day, open_dt) < 90",
)
ACTIVITY_FEATURES = (
    "year_purchases > 0",
    "quarter_purchases > 0",
    "log1p(year_purchases)",
    "log1p(quarter_purchases)",
    "log1p(quarter_spend)",
    "log1p(datediff(cut_day, last_purchase_dt))",
)
# Compare the last quarter with the account's average quarter, since spend tends to revert to the mean.
_QUARTERS_OBSERVED = "greatest(least(datediff(cut_day, open_dt), 365) / 91.25, 0.25)"
TREND_FEATURES = (
    f"log1p(year_spend / {_QUARTERS_OBSERVED})",
    f"log1p(year_purchases / {_QUARTERS_OBSERVED})",
    f"least(year_purchases / {_QUARTERS_OBSERVED}, 5)",
    f"try_divide(quarter_spend * {_QUARTERS_OBSERVED}, year_spend)",
    "log1p(try_divide(year_spend, year_purchases))",
    "year_purchases > 1 AND one_amount",
)
DIGITAL_FEATURES = (
    "mobileapp_link_flag = 'Y'",
    "mobileapp_link_flag = 'N'",
    "wallet_purchases / (year_purchases + 2)",
    "wallet_purchases > 0",
    # Centred on typical open and click rates, so a customer with no email history is treated as average.
    "(campaigns_opened - 0.4 * campaigns) / (campaigns + 2)",
    "(campaigns_clicked - 0.15 * campaigns) / (campaigns + 2)",
)


def _lookback_period(cutoff: date) -> Period:
    return Period(cutoff - timedelta(days=HISTORY_DAYS), cutoff - timedelta(days=1))


def with_cutoff_date(df: DataFrame, cutoffs: Mapping[str, date]) -> DataFrame:
    return df.withColumn(
        "cut_day",
        translate(
            "cut", {name: date_literal(cutoff) for name, cutoff in cutoffs.items()}
        ),
    )


def aggregate_purchase_history(
    transactions: DataFrame, cutoffs: Mapping[str, date], outcome_months: int = 0
) -> DataFrame:
    """Aggregate purchases per `cut` and account over the year and the three months before the cutoff.

    `later_spend` is an outcome, not a feature: the spend in the `outcome_months` calendar months from the cutoff.
    Redelivered transactions are deduplicated only when that outcome is requested. Duplicates barely
    affect the features, and deduplication shuffles every purchase.
    """
    periods = {
        name: Period(
            _lookback_period(cutoff).start,
            max(cutoff, add_months(cutoff, outcome_months)) - timedelta(days=1),
        )
        for name, cutoff in cutoffs.items()
    }
    purchases = PurchaseFilter(Period.covering(periods.values())).of(transactions)
    flagged_df = purchases.withColumn("by_wallet", F.isnotnull("crm_mobilewallet_type"))
    prepared_df = (
        deduplicate_transactions(flagged_df, "trandate", "crm_amt_net", "by_wallet")
        if outcome_months
        else flagged_df
    )
    exploded_df = explode_periods(prepared_df, "trandate", periods, "cut")
    before_cutoff = F.col("trandate") < F.col("cut_day")
    in_last_quarter = before_cutoff & (F.col("trandate") >= F.add_months("cut_day", -3))
    amount = F.when(before_cutoff, F.col("crm_amt_net"))
    return (
        with_cutoff_date(exploded_df, cutoffs)
        .groupBy("cut", ACCOUNT_ID)
        .agg(
            *alias_columns(
                year_purchases=F.count_if(before_cutoff),
                quarter_purchases=F.count_if(in_last_quarter),
                wallet_purchases=F.count_if(before_cutoff & F.col("by_wallet")),
                year_spend=sum_where(before_cutoff),
                quarter_spend=sum_where(in_last_quarter),
                later_spend=sum_where(~before_cutoff),
                last_purchase_dt=F.max(F.when(before_cutoff, F.col("trandate"))),
                one_amount=F.min(amount) == F.max(amount),
            )
        )
    )


def aggregate_email_history(
    events: DataFrame, cutoffs: Mapping[str, date]
) -> DataFrame:
    """Count campaigns received, opened and clicked per `cut` and account in the year before the cutoff."""
    periods = {name: _lookback_period(cutoff) for name, cutoff in cutoffs.items()}
    lookback_events = events.filter(
        Period.covering(periods.values()).has_time("event_captured_dt")
    )
    return (
        explode_periods(
            lookback_events.withColumn("day", cast_to_date("event_captured_dt")),
            "day",
            periods,
            "cut",
        )
        .groupBy("cut", F.col(CUSTOMER_ID).alias(ACCOUNT_ID), "campaign_id")
        .agg(
            *alias_columns(
                opened="bool_or(event_type = 'open')",
                clicked="bool_or(event_type = 'click')",
            )
        )
        .groupBy("cut", ACCOUNT_ID)
        .agg(
            *alias_columns(
                campaigns="count(*)",
                campaigns_opened="count_if(opened)",
                campaigns_clicked="count_if(clicked)",
            )
        )
    )


def with_history(df: DataFrame, history: DataFrame) -> DataFrame:
    """Left join the history aggregates on `cut` and account, filling missing values with 0.

    An account with no history row must have the same features as one whose row holds only an outcome.
    Otherwise the difference between null and 0 would leak post-cutoff spend to the model.
    """
    join_keys = ["cut", ACCOUNT_ID]
    return df.join(history, join_keys, "left").fillna(
        0, history.drop(*join_keys).columns
    )
