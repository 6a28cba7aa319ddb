"""The onboarding journey: new accounts, their completed tasks and their milestone dates.

Every event table is aggregated by account before it is joined, so each is read once and an
account with a third of the transactions does not skew the join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.dates import date_literal, cast_to_date
from offerloom.functions.rules import flag, alias_columns, yes_no_flag
from offerloom.functions.text import extract_account_id, strip_country_markers
from offerloom.operators.copies import (
    DUPLICATE_COUNT,
    count_duplicates,
    explode_duplicates,
)
from offerloom.operators.sampling import global_holdout_flag
from offerloom.operators.spend import (
    CASH_ADVANCE,
    FINANCED_PURCHASE,
    PURCHASE,
    REPAYMENT,
    is_transaction_type,
)
from offerloom.sources.schemas import ACCOUNT_ID

# The transaction types that set each usage flag.
USAGE_FLAGS = {
    "card_used_flag": (PURCHASE, FINANCED_PURCHASE, CASH_ADVANCE),
    "scheme_purchase_flag": (PURCHASE,),
    "pay_statement_flag": (REPAYMENT,),
}
TASK_FLAGS = (
    "mobileapp_link_flag",
    "crm_card_activation_flag",
    "card_used_flag",
    "pay_statement_flag",
)

# The date column for each milestone.
MILESTONES = {
    "link": "link_dt",
    "mobile_provision": "mobile_provision_dt",
    "activation": "activation_dt",
    "sch": "first_sch_dt",
    "rf": "first_rf_dt",
    "repay": "first_repay_dt",
    "stmt": "stmt_dt",
}
SPEND_MILESTONES = {"sch": PURCHASE, "rf": FINANCED_PURCHASE}
STATEMENT_PREFERENCE_CASE = "SCPR"


@dataclass(frozen=True)
class JourneyConfig:
    """Configuration for onboarding eligibility and permitted email content.

    An account present in both card systems or both case systems appears once per system, unless
    `merge_systems` is True. Purchase frequencies include refunds unless `count_refunds` is False.
    """

    launch_date: date | str
    products: tuple[str, ...]
    approved_merchants: tuple[str, ...]
    phone_wallets: tuple[str, ...]
    generic_channel: str = "Internet"
    holdout_percent: int = 10
    program_days: int = 60
    merge_systems: bool = False
    count_refunds: bool = True


def get_new_accounts(
    card: DataFrame, config: JourneyConfig, run_date: date | str
) -> DataFrame:
    """Return accounts of the configured products opened on or after the launch date, cleaned for use in emails.

    An email may only name an approved merchant; all other accounts get the generic channel.
    """
    merchant = strip_country_markers("top_dealer_name")
    channel = F.when(
        merchant.isin(*config.approved_merchants), F.col("application_channel")
    )
    is_new = (F.col("open_dt") >= date_literal(config.launch_date)) & F.col(
        "crm_product"
    ).isin(*config.products)
    return card.filter(is_new).select(
        ACCOUNT_ID,
        "customer_master_id",
        "clv_customer_id",
        "open_dt",
        "crm_product",
        "crm_product_variant",
        channel.otherwise(config.generic_channel).alias("application_channel"),
        merchant.alias("originating_merchant"),
        "mobileapp_link_flag",
        "crm_otb_amt",
        *alias_columns(
            crm_card_activation_flag=yes_no_flag("crm_card_activation_flag = 1"),
            ach_flag=yes_no_flag("ach_flag = 'Y'"),
            amt_due_flag=yes_no_flag("curr_bal_amt > 0"),
            days_on_book=F.datediff(date_literal(run_date), "open_dt"),
        ),
    )


def with_usage_flags(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the usage flags: 'Y' if the account has a transaction of a matching type, else 'N'."""
    usage = (
        transactions.filter(
            is_transaction_type(
                *dict.fromkeys(
                    txn_type
                    for txn_types in USAGE_FLAGS.values()
                    for txn_type in txn_types
                )
            )
        )
        .groupBy(ACCOUNT_ID)
        .agg(
            *[
                F.bool_or(is_transaction_type(*txn_types)).alias(name)
                for name, txn_types in USAGE_FLAGS.items()
            ]
        )
    )
    return accounts.join(usage, ACCOUNT_ID, "left").withColumns(
        {name: yes_no_flag(F.col(name)) for name in USAGE_FLAGS}
    )


def with_progress(
    accounts: DataFrame, transactions: DataFrame, config: JourneyConfig
) -> DataFrame:
    """Add the usage flags, `task_done` from 0 to 4, and the standing `control_group`."""
    return with_usage_flags(accounts, transactions).withColumns(
        {
            "task_done": sum(flag(F.col(task) == "Y") for task in TASK_FLAGS),
            "control_group": global_holdout_flag(ACCOUNT_ID, config.holdout_percent),
        }
    )


def _source_system_keys(config: JourneyConfig) -> list[str]:
    return [] if config.merge_systems else ["source_system"]


def build_journey_audience(
    accounts: DataFrame,
    config: JourneyConfig,
    *,
    wallets: DataFrame,
    details: DataFrame,
    eligibility: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Add the attributes that determine each new account's next email. Duplicate consent rows duplicate the account."""
    provisioned = (
        wallets.filter(
            (F.col("active_status") == "Y")
            & F.col("wallet_type").isin(*config.phone_wallets)
        )
        .select(ACCOUNT_ID, *_source_system_keys(config))
        .distinct()
        .select(ACCOUNT_ID, F.lit(True).alias("provisioned"))
    )
    consent = eligibility.select(
        ACCOUNT_ID, "marketable_emob_flag", "serviceable_flag", "dns_digital_flag"
    )
    enriched = (
        with_progress(accounts, transactions, config)
        .join(details.select(ACCOUNT_ID, "stmt_pref_flag"), ACCOUNT_ID, "left")
        .join(provisioned, ACCOUNT_ID, "left")
        .join(count_duplicates(consent), ACCOUNT_ID, "left")
        .fillna({DUPLICATE_COUNT: 1})
    )
    return explode_duplicates(enriched).select(
        *accounts.columns,
        yes_no_flag("provisioned").alias("mobile_provisioned_flag"),
        "stmt_pref_flag",
        yes_no_flag("marketable_emob_flag = 'Y'").alias("marketable_emob_flag"),
        yes_no_flag("serviceable_flag = 'Y'").alias("serviceable_flag"),
        F.col("dns_digital_flag").alias("cem_optout_flag"),
        *USAGE_FLAGS,
        "task_done",
        "control_group",
    )


def first_transaction_date(txn_type: str) -> Column:
    """Return an aggregate expression for the earliest transaction date of the given type."""
    return F.min(F.when(is_transaction_type(txn_type), F.col("trandate")))


def _aggregate_transaction_milestones(
    transactions: DataFrame, config: JourneyConfig
) -> DataFrame:
    count_flag = F.lit(1) if config.count_refunds else flag("crm_amt_net > 0")
    aggregates = {MILESTONES["repay"]: first_transaction_date(REPAYMENT)}
    for name, txn_type in SPEND_MILESTONES.items():
        aggregates[MILESTONES[name]] = first_transaction_date(txn_type)
        aggregates[f"amount_{name}"] = F.sum(
            F.when(is_transaction_type(txn_type), F.col("crm_amt_net"))
        )
        aggregates[f"freq_{name}"] = F.sum(
            F.when(is_transaction_type(txn_type), count_flag)
        )
    return (
        transactions.filter(is_transaction_type(REPAYMENT, *SPEND_MILESTONES.values()))
        .groupBy(ACCOUNT_ID)
        .agg(*alias_columns(**aggregates))
    )


def _get_first_event_dates(
    events: DataFrame,
    account_id: Column,
    time_column: str,
    milestone: str,
    extra_keys: list[str],
) -> DataFrame:
    first_date = cast_to_date(F.min(time_column)).alias(MILESTONES[milestone])
    return (
        events.groupBy(account_id.alias(ACCOUNT_ID), *extra_keys)
        .agg(first_date)
        .drop(*extra_keys)
    )


def with_journey_milestones(
    accounts: DataFrame,
    config: JourneyConfig,
    *,
    card: DataFrame,
    links: DataFrame,
    wallets: DataFrame,
    cases: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Add each milestone's date and days since `open_dt`, plus the amount and frequency for spend milestones."""
    statement_cases = cases.filter(F.col("action_code") == STATEMENT_PREFERENCE_CASE)
    system_keys = _source_system_keys(config)
    enriched = accounts
    for milestone_dates in (
        card.select(
            ACCOUNT_ID,
            cast_to_date("crm_card_activation_dt").alias(MILESTONES["activation"]),
        ),
        _aggregate_transaction_milestones(transactions, config),
        _get_first_event_dates(
            links.filter("linking_type = 'LINKED'"),
            F.col("account_number"),
            "event_date",
            "link",
            [],
        ),
        _get_first_event_dates(
            wallets.filter("active_status = 'Y'"),
            F.col(ACCOUNT_ID),
            "provision_date",
            "mobile_provision",
            system_keys,
        ),
        _get_first_event_dates(
            statement_cases,
            extract_account_id("long_account"),
            "create_dt",
            "stmt",
            system_keys,
        ),
    ):
        enriched = enriched.join(milestone_dates, ACCOUNT_ID, "left")
    columns = accounts.columns
    for name, date_column in MILESTONES.items():
        columns += [
            date_column,
            F.datediff(date_column, "open_dt").alias(f"{name}_day"),
        ]
        if name in SPEND_MILESTONES:
            columns += [f"amount_{name}", f"freq_{name}"]
    return enriched.select(*columns)
