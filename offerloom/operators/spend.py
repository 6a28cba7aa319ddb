"""Purchase filters and per-account spend aggregates, such as average monthly spend.

Every summary here is a single aggregation that Spark can partially compute before the shuffle, so
an account with a third of all transactions does not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.dates import Period, date_literal, month_key, months_since
from offerloom.functions.money import safe_average, sum_where
from offerloom.functions.rules import first_match, flag, alias_columns, translate
from offerloom.operators.joins import skew_join
from offerloom.sources.schemas import ACCOUNT_ID

# Transaction types of the card ledger.
PURCHASE = "SCH"
FINANCED_PURCHASE = "RF"
CASH_ADVANCE = "CASH"
REPAYMENT = "PAYMENT"

ONLINE_ENTRY = "CARDNOTPRESENT_ONLINE"
IS_INTERNATIONAL = "crm_intl_flag = 1"

MONTHS_PER_MASK = 64


def is_transaction_type(*txn_types: str) -> Column:
    return F.col("crm_tran_type").isin(*txn_types)


@dataclass(frozen=True)
class PurchaseFilter:
    """Filter for ordinary purchases, optionally restricted to a period and a set of ledgers."""

    period: Period | None = None
    ledgers: tuple[int, ...] = ()
    positive_only: bool = True

    def during(self, start: date | str, end: date | str) -> PurchaseFilter:
        return replace(self, period=Period(start, end))

    def of(self, transactions: DataFrame) -> DataFrame:
        filtered = transactions.filter(is_transaction_type(PURCHASE))
        if self.positive_only:
            filtered = filtered.filter("crm_amt_net > 0")
        if self.period:
            filtered = filtered.filter(self.period.has_day("trandate"))
        return (
            filtered.filter(F.col("orgnbr").isin(*self.ledgers))
            if self.ledgers
            else filtered
        )


def deduplicate_transactions(transactions: DataFrame, *columns: str) -> DataFrame:
    """Select `txn_id`, the account ID and `columns`, dropping redelivered duplicates and null account IDs.

    Rows with the same `txn_id` are identical, so only the required columns need to be shuffled.
    """
    return (
        transactions.filter(F.col(ACCOUNT_ID).isNotNull())
        .select("txn_id", ACCOUNT_ID, *columns)
        .distinct()
    )


def explode_periods(
    df: DataFrame, date_column: str, periods: Mapping[str, Period], into: str
) -> DataFrame:
    """Emit each row once per period containing its date, adding the name as `into`, `period_start` and `period_end`."""
    period_structs = [
        F.struct(
            F.lit(name).alias(into),
            *alias_columns(
                period_start=date_literal(p.start), period_end=date_literal(p.end)
            ),
        )
        for name, p in periods.items()
    ]
    return df.select("*", F.inline(F.array(*period_structs))).filter(
        f"{date_column} BETWEEN period_start AND period_end"
    )


def active_months(period: Period, condition: Column | None = None) -> Column:
    """Return an aggregate expression counting the period's calendar months with a row (matching `condition`, if given).

    Months are tracked in a bitmask, which avoids the second shuffle and the row expansion of a
    distinct count.
    """
    month_index = months_since("trandate", period.start)
    month_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), month_index % MONTHS_PER_MASK
    )
    is_included = F.lit(True) if condition is None else condition
    total = F.lit(0)
    for mask_start in range(0, len(period.months), MONTHS_PER_MASK):
        in_mask = is_included & month_index.between(
            mask_start, mask_start + MONTHS_PER_MASK - 1
        )
        total = total + F.bit_count(F.bit_or(F.when(in_mask, month_bit).otherwise(0)))
    return total


def monthly_average(period: Period, condition: Column | None = None) -> Column:
    """Return an aggregate expression for average spend per active month, to the cent, or 0 if there is no spend."""
    total = F.sum("crm_amt_net") if condition is None else sum_where(condition)
    return safe_average(total, active_months(period, condition))


def window_spend(
    transactions: DataFrame,
    purchases: PurchaseFilter,
    by: Sequence[str] = (ACCOUNT_ID, "orgnbr"),
) -> DataFrame:
    """Compute purchase total, count, active months and average per active month, by account and ledger by default."""
    return (
        purchases.of(transactions)
        .groupBy(*by)
        .agg(
            F.sum("crm_amt_net").alias("txn_amt"),
            F.count("*").alias("txn_cnt"),
            active_months(purchases.period).alias("active_months"),
        )
        .withColumn("avg_amt", safe_average("txn_amt", "active_months"))
    )


def quarterly_spend(
    transactions: DataFrame,
    purchases: PurchaseFilter,
    category: str = IS_INTERNATIONAL,
    name: str = "intl",
) -> DataFrame:
    """Compute average monthly spend per account: overall, in one category, and in that category per calendar quarter.

    Quarters are ordered by first occurrence in the period. `<name>_avg_q_amt` is their mean, counting
    a quarter without spend as 0 so that steady spenders rank above those with one large trip.
    """
    period = purchases.period
    in_category = F.expr(category)
    quarters = dict.fromkeys((month + 2) // 3 for _, month in period.months)
    quarter_averages = {
        f"{name}_q{quarter}_amt": monthly_average(
            period, in_category & (F.quarter("trandate") == quarter)
        )
        for quarter in quarters
    }
    return (
        purchases.of(transactions)
        .groupBy(ACCOUNT_ID)
        .agg(
            monthly_average(period).alias("overall_avg_amt"),
            monthly_average(period, in_category).alias(f"{name}_avg_amt"),
            *[amount.alias(column) for column, amount in quarter_averages.items()],
        )
        .withColumn(
            f"{name}_avg_q_amt",
            safe_average(
                F.expr(" + ".join(quarter_averages)), F.lit(len(quarter_averages))
            ),
        )
    )


def aggregate_campaign_spend(
    transactions: DataFrame,
    periods: Mapping[str, Period],
    days_before: int,
    days_after: Sequence[int],
    members: DataFrame | None = None,
) -> DataFrame:
    """Per `campaign_code` and account, the purchases before its period, during it and up to so many days after.

    `members` limits the result to its own pairs of `campaign_code` and account. The join with them also brings
    an account's purchases together, so that the sums are nearly complete before they are shuffled.
    """
    extended_periods = {
        code: Period(
            period.days_before(days_before).start,
            period.days_after(max(days_after)).end,
        )
        for code, period in periods.items()
    }
    purchases = deduplicate_transactions(
        PurchaseFilter(Period.covering(extended_periods.values())).of(transactions),
        "trandate",
        "crm_amt_net",
    )
    days_to_end = F.datediff(F.date_sub("period_end", max(days_after)), "trandate")
    has_started = F.datediff("trandate", "period_start") >= days_before
    window_conditions = {
        "before_amt": ~has_started,
        "during_amt": has_started & (days_to_end >= 0),
        **{f"after{days}_amt": days_to_end.between(-days, -1) for days in days_after},
    }
    member_filter = F.lit(True)
    if members is not None:
        memberships = members.select(
            ACCOUNT_ID, F.col("campaign_code").alias("listed_in")
        ).distinct()
        # A shuffle hash join holds only the members in memory and avoids sorting a high-volume account's purchases.
        purchases = skew_join(purchases, memberships.hint("shuffle_hash"), [ACCOUNT_ID])
        member_filter = F.col("campaign_code") == F.col("listed_in")
    return (
        explode_periods(purchases, "trandate", extended_periods, "campaign_code")
        .filter(member_filter)
        .groupBy("campaign_code", ACCOUNT_ID)
        .agg(
            *[
                sum_where(condition).alias(name)
                for name, condition in window_conditions.items()
            ]
        )
    )


def build_purchase_features(
    transactions: DataFrame, purchases: PurchaseFilter
) -> DataFrame:
    """Return each purchase with its month, its age at the end of the period, and merchant and channel labels."""
    period_end = purchases.period.end
    pos_entry = F.col("crm_pos_entry")
    is_online = pos_entry == ONLINE_ENTRY

    def international_flag(condition: Column) -> Column:
        is_unknown = "crm_pos_entry IS NULL OR crm_intl_flag IS NULL"
        return first_match(
            [("Unknown", is_unknown), ("Y", F.expr(IS_INTERNATIONAL) & condition)], "N"
        )

    return purchases.of(transactions).select(
        "txn_id",
        ACCOUNT_ID,
        "crm_amt_net",
        month_key("trandate").alias("tran_year_mth"),
        F.datediff("trandate", date_literal(period_end)).alias("days_btw"),
        (
            (period_end.day - F.dayofmonth("trandate")) / 31
            - months_since("trandate", period_end)
        ).alias("mths_btw"),
        F.coalesce("mcc_group", F.lit("UNKNOWN")).alias("mcc_group"),
        F.coalesce("crm_merchant", "crm_tran_type").alias("crm_merchant"),
        translate(
            "crm_intl_flag", {1: "International", 0: "Domestic"}, "Unknown"
        ).alias("intl_label"),
        F.when(is_online, "Y")
        .otherwise(F.coalesce(pos_entry, F.lit("UNKNOWN")))
        .alias("if_online_spend"),
        international_flag(is_online).alias("if_intl_spend_online"),
        international_flag(~is_online).alias("if_intl_spend_other"),
        flag("crm_mobilewallet_type IS NOT NULL").alias("mobilewallet_flag"),
    )
