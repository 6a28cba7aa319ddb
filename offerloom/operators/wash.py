"""List washing (suppression): select marketable accounts and label the rest with their first exclusion."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.rules import Rule, all_of, first_match, flag, is_true
from offerloom.operators.joins import skew_join
from offerloom.operators.spend import PurchaseFilter
from offerloom.sources.schemas import ACCOUNT_ID

MIN_OPEN_TO_BUY = 300
OPT_INS = ("acma_optin", "spamhaus_optin")
BOTH_OPT_INS = "acma_optin = 'I' AND spamhaus_optin = 'I'"

CONSENT_FLAGS = {
    "not_marketable": "marketable_cards_flag != 'Y' OR dns_digital_flag != 'I'",
    "spam_ineligible": "spamhaus_optin = 'I' AND acma_optin IS NULL",
    "optin_eligible": BOTH_OPT_INS,
}


@dataclass(frozen=True)
class WashConfig:
    """A campaign's base population and its exclusion rules, in reporting order.

    Conditions can reference account detail and consent columns, their derived flags, and `card_columns`.
    `non_transactor` is also available when `activity` defines the qualifying purchases. Rows that fail
    the `consent` predicate are dropped from the base population.
    """

    products: tuple[str, ...]
    exclusions: tuple[Rule, ...]
    passed_label: str = "Total Passed Wash"
    card_columns: tuple[str, ...] = ()
    consent: str | None = None
    activity: PurchaseFilter | None = None
    min_open_to_buy: int = MIN_OPEN_TO_BUY


def with_detail_flags(
    details: DataFrame, min_open_to_buy: int = MIN_OPEN_TO_BUY
) -> DataFrame:
    """Add 0/1 flags derived from the account details, and the credit limit rounded to an integer."""
    return details.withColumns(
        {
            "creditlimit": F.round("creditlimit_amt").cast("bigint"),
            "inactive": flag("crm_account_active_flag <= 0"),
            "missing_contact": flag("first_name IS NULL OR emailaddress IS NULL"),
            "low_otb": flag(
                F.col("creditlimit_amt") - F.col("curr_bal_amt") <= min_open_to_buy
            ),
        }
    )


def with_consent_flags(eligibility: DataFrame) -> DataFrame:
    """Add 0/1 flags derived from the consent feed."""
    return eligibility.withColumns(
        {name: flag(condition) for name, condition in CONSENT_FLAGS.items()}
    )


def with_non_transactor(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add `non_transactor`: 1 if the account has no rows in `purchases`, otherwise 0."""
    transactors = (
        purchases.select(ACCOUNT_ID).distinct().withColumn("non_transactor", F.lit(0))
    )
    return accounts.join(transactors, ACCOUNT_ID, "left").fillna({"non_transactor": 1})


def build_audience_base(
    wash: WashConfig,
    details: DataFrame,
    eligibility: DataFrame,
    card: DataFrame | None = None,
    transactions: DataFrame | None = None,
) -> DataFrame:
    """Return one row per account and consent record for `wash.products`, with all columns the rules can use.

    Tables with one row per account are joined first. Consent can have any number of rows per
    account, so it is joined last, in a join whose skewed partitions can be split.
    """
    accounts = with_detail_flags(
        details.filter(F.col("crm_product").isin(*wash.products)), wash.min_open_to_buy
    )
    if wash.card_columns:
        accounts = accounts.join(
            card.select(ACCOUNT_ID, *wash.card_columns), ACCOUNT_ID, "left"
        )
    if wash.activity:
        accounts = with_non_transactor(accounts, wash.activity.of(transactions))
    base = skew_join(accounts, with_consent_flags(eligibility), [ACCOUNT_ID])
    return base.filter(wash.consent) if wash.consent else base


def filter_marketable(base: DataFrame, wash: WashConfig) -> DataFrame:
    """Keep rows that match no exclusion rule. Each predicate is pushed down to its source table."""
    return base.filter(all_of(~is_true(rule.when) for rule in wash.exclusions))


def with_dropout_flag(base: DataFrame, wash: WashConfig) -> DataFrame:
    """Add `dropout_flag` (the first matching exclusion, or the passed label) and its `wash_step`."""
    passed_label = F.replace(
        F.lit(wash.passed_label), F.lit("{product}"), F.col("crm_product")
    )
    steps = [(step, rule.when) for step, rule in enumerate(wash.exclusions, 1)]
    return base.withColumns(
        {
            "dropout_flag": first_match(wash.exclusions, passed_label),
            "wash_step": first_match(steps, len(steps) + 1),
        }
    )


def passes_wash(wash: WashConfig) -> Column:
    """Return a predicate that is true when `dropout_flag` is not an exclusion label."""
    return ~F.col("dropout_flag").isin([rule.label for rule in wash.exclusions])


def count_waterfall(
    washed_accounts: DataFrame, group_col: str = "crm_product"
) -> DataFrame:
    """Count rows per `dropout_flag` with a running total in rule order, plus a total row per `group_col` value."""
    window = Window.partitionBy(group_col)
    step_counts = (
        washed_accounts.groupBy(group_col, "wash_step", "dropout_flag")
        .agg(F.count("*").alias("t_num"))
        .select(
            "*",
            F.sum("t_num").over(window.orderBy("wash_step")).alias("running_total"),
            F.max("wash_step").over(window).alias("last_step"),
        )
    )
    step_row = _waterfall_row(F.col("dropout_flag"), "t_num")
    total_row = _waterfall_row(
        F.concat(F.col(group_col), F.lit("-Total")), "running_total"
    )
    rows = F.when(
        F.col("wash_step") == F.col("last_step"), F.array(step_row, total_row)
    ).otherwise(F.array(step_row))
    return step_counts.select(group_col, F.inline(rows))


def _waterfall_row(label: Column, count_col: str) -> Column:
    return F.struct(
        label.alias("dropout_flag"), F.col(count_col).alias("t_num"), "running_total"
    )


def count_flag_combinations(
    details: DataFrame, eligibility: DataFrame, flag_cols: Sequence[str]
) -> DataFrame:
    """Join accounts to consent records and count rows for each combination of product and flags."""
    joined = skew_join(
        with_detail_flags(details), with_consent_flags(eligibility), [ACCOUNT_ID]
    )
    return joined.groupBy("crm_product", *flag_cols).agg(F.count("*").alias("n"))
