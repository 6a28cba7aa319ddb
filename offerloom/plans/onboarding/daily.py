"""Daily jobs that build the onboarding journey tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.campaigns import (
    FIRST_ONBOARDING_EMAIL_DATE,
    ONBOARDING_JOURNEY,
    ONBOARDING_ACTIONS,
    ONBOARDING_PROGRAM,
    RUN_DATE,
)
from offerloom.functions.dates import as_date, date_literal, timestamp_literal
from offerloom.functions.rules import Rule
from offerloom.functions.text import is_valid_recipient_id, format_name_parts
from offerloom.operators.engagement import get_first_touches, get_launched_campaigns
from offerloom.operators.joins import broadcast_if_small, skew_join
from offerloom.operators.merging import get_changed_rows
from offerloom.operators.onboarding import (
    JourneyConfig,
    build_journey_audience,
    with_journey_milestones,
    get_new_accounts,
    with_usage_flags,
)
from offerloom.operators.summaries import find_duplicate_keys
from offerloom.plans.findings import publish
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.scratch import output_location
from offerloom.sources.tables import (
    key_bucket,
    empty_dataframe,
    output_folder,
    output_table,
    partitioned_table,
    stored_table,
)
from offerloom.sources.warehouse import read_table, read_tables

AUDIENCE_TABLE = "onboarding_audience"


def onboarding_accounts(
    spark: SparkSession, source: str, *, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Return new accounts with the merchant name, channel and flags cleaned for use in emails."""
    return get_new_accounts(
        read_table(spark, source, "account_card"), ONBOARDING_JOURNEY, run_date
    )


def onboarding_audience(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_date: date | str = RUN_DATE,
    launch_date: date | str = ONBOARDING_JOURNEY.launch_date,
    products: Sequence[str] = ONBOARDING_JOURNEY.products,
    approved_merchants: Sequence[str] = ONBOARDING_JOURNEY.approved_merchants,
    merge_systems: bool = ONBOARDING_JOURNEY.merge_systems,
) -> DataFrame:
    """Rebuild the audience table the mailing platform uses to select each new account's next onboarding email."""
    config = replace(
        ONBOARDING_JOURNEY,
        launch_date=launch_date,
        products=tuple(products),
        approved_merchants=tuple(approved_merchants),
        merge_systems=merge_systems,
    )
    audience_df = build_journey_audience(
        get_new_accounts(read_table(spark, source, "account_card"), config, run_date),
        config,
        wallets=read_table(spark, source, "mobile_wallet"),
        details=read_table(spark, source, "account_details"),
        eligibility=read_table(spark, source, "account_eligibility"),
        transactions=read_table(spark, source, "card_txn"),
    )
    return output_table(spark, target, AUDIENCE_TABLE).replace(audience_df)


def load_milestones(
    spark: SparkSession, source: str, accounts_df: DataFrame, config: JourneyConfig
) -> DataFrame:
    """Read the warehouse event tables and apply `with_journey_milestones` to the given accounts."""
    return with_journey_milestones(
        accounts_df,
        config,
        card=read_table(spark, source, "account_card"),
        links=read_table(spark, source, "account_link"),
        wallets=read_table(spark, source, "mobile_wallet"),
        cases=read_table(spark, source, "service_case"),
        transactions=read_table(spark, source, "card_txn"),
    )


def onboarding_milestones(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_date: date | str = RUN_DATE,
    merge_systems: bool = ONBOARDING_JOURNEY.merge_systems,
    count_refunds: bool = ONBOARDING_JOURNEY.count_refunds,
) -> DataFrame:
    """Rebuild the report of each new account's first app link, wallet setup, purchase and repayment dates.

    Covers the accounts in the onboarding audience in `target`, which is built first if missing.
    """
    config = replace(
        ONBOARDING_JOURNEY, merge_systems=merge_systems, count_refunds=count_refunds
    )
    target = output_location(spark, target)
    audience_table = output_table(spark, target, AUDIENCE_TABLE)
    audience_df = (
        audience_table.read()
        if audience_table.exists()
        else onboarding_audience(spark, source, target, run_date=run_date)
    )
    days_on_book = F.datediff(date_literal(run_date), "open_dt")
    accounts_df = audience_df.select(
        ACCOUNT_ID,
        "open_dt",
        days_on_book.alias("days_on_book"),
        F.when(days_on_book <= config.program_days, "Y")
        .otherwise("N")
        .alias("current_program"),
        "crm_product",
        "crm_product_variant",
        "originating_merchant",
        "application_channel",
        "task_done",
        F.expr("if(control_group = 'N', 'Treatment', 'Control')").alias(
            "control_group"
        ),
    ).distinct()
    return output_table(spark, target, "onboarding_milestones").replace(
        load_milestones(spark, source, accounts_df, config)
    )


def onboarding_campaigns(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per launched onboarding campaign and name, with the journey step parsed from the name."""
    campaigns_df = get_launched_campaigns(
        read_table(spark, source, "launch_state"), ONBOARDING_PROGRAM
    )
    return campaigns_df.select(
        "campaign_id",
        "campaign_name",
        F.rtrim(format_name_parts("3_4 5 6")).alias("campaign_group"),
    )


def get_onboarding_touches(
    events_df: DataFrame,
    campaigns_df: DataFrame,
    action_rules: Sequence[Rule],
    first_day: date | str = FIRST_ONBOARDING_EMAIL_DATE,
) -> DataFrame:
    """Return valid recipients' first touches on the given campaigns, excluding test sends before `first_day`."""
    campaign_events_df = skew_join(
        events_df.filter(is_valid_recipient_id()),
        campaigns_df,
        ["campaign_id"],
        "left_semi",
    )
    return get_first_touches(campaign_events_df, action_rules).filter(
        F.col("event_captured_dt") >= date_literal(first_day)
    )


def onboarding_email_log(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_day: date | str = FIRST_ONBOARDING_EMAIL_DATE,
) -> DataFrame:
    """Rebuild the log of first send, open and click dates per customer and onboarding email."""
    campaigns_df = broadcast_if_small(onboarding_campaigns(spark, source))
    touches_df = get_onboarding_touches(
        read_table(spark, source, "email_event"),
        campaigns_df,
        ONBOARDING_ACTIONS,
        first_day,
    )
    email_log_df = skew_join(touches_df, campaigns_df, ["campaign_id"]).select(
        CUSTOMER_ID,
        "campaign_id",
        "campaign_name",
        "table_from",
        "event_captured_dt",
        "campaign_group",
    )
    renamed_campaigns_df = find_duplicate_keys(
        onboarding_campaigns(spark, source), "campaign_id"
    )
    return publish(
        spark,
        target,
        "onboarding_email_log",
        email_log_df,
        {"campaign with several names": renamed_campaigns_df},
    )


def _get_usage_flags_as_of(
    spark: SparkSession, source: str, run_date: date
) -> DataFrame:
    """Return point-in-time usage flags for new accounts, using only transactions loaded by the end of `run_date`."""
    card_df, transactions_df = read_tables(spark, source, "account_card", "card_txn")
    accounts_df = (
        get_new_accounts(card_df, ONBOARDING_JOURNEY, run_date)
        .filter("days_on_book >= 0")
        .select(ACCOUNT_ID)
    )
    return with_usage_flags(
        accounts_df,
        transactions_df.filter(
            F.col("load_dt") < timestamp_literal(run_date + timedelta(days=1))
        ),
    )


def onboarding_flag_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_date: date | str = RUN_DATE,
    first_run_date: date | str | None = date(2024, 5, 31),
) -> DataFrame:
    """Upsert the usage flags as of `run_date` into the state table and return only new or changed accounts.

    Missing state is initialized as of `first_run_date`, or starts empty if that is None. Each
    run date's changes are written to a separate table, so a rerun returns the same rows.
    """
    run_date = as_date(run_date)
    target = output_folder(spark, target)
    state_table = partitioned_table(
        spark, target, "onboarding_state", key_bucket(ACCOUNT_ID)
    )
    changes_table = stored_table(spark, target, f"onboarding_changes_{run_date:%Y%m%d}")
    if not state_table.exists() and first_run_date:
        initial_date = as_date(first_run_date)
        state_table.write(
            _get_usage_flags_as_of(spark, source, initial_date),
            {"run_date": initial_date.isoformat()},
        )
    stored_date = as_date(state_table.notes().get("run_date", date.min))
    if run_date < stored_date:
        raise ValueError(
            f"the stored state is of {stored_date} and cannot go back to {run_date}"
        )
    if run_date > stored_date or not changes_table.exists():
        current_df = _get_usage_flags_as_of(spark, source, run_date)
        previous_df = (
            state_table.read()
            if state_table.exists()
            else empty_dataframe(spark, current_df.schema)
        )
        changes_df = changes_table.replace(
            get_changed_rows(previous_df, current_df, ACCOUNT_ID)
        )
        state_table.upsert(
            changes_df.drop("change_type"),
            [ACCOUNT_ID],
            {"run_date": run_date.isoformat()},
        )
    return changes_table.read()
