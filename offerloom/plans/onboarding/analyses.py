"""Performance analyses for the onboarding journey."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerloom.campaigns import (
    APP_CLICK,
    EMAIL_SENT,
    ONBOARDING_JOURNEY,
    ONBOARDING_ACTIONS,
    ONBOARDING_PROGRAM,
    PAY_BILL_CLICK,
    RUN_DATE,
    WALLET_CLICK,
)
from offerloom.functions.dates import (
    date_literal,
    cast_to_date,
    month_number,
    format_month_number,
)
from offerloom.functions.rules import (
    first_match,
    flag,
    is_true,
    alias_columns,
    translate,
)
from offerloom.functions.text import strip_country_markers
from offerloom.operators.experiments import compare_groups, resolve_member_arms
from offerloom.operators.joins import broadcast_if_small, skew_join
from offerloom.operators.onboarding import MILESTONES, with_progress
from offerloom.operators.ordering import with_running_total
from offerloom.operators.summaries import frequencies, share_within
from offerloom.plans.onboarding.daily import (
    load_milestones,
    onboarding_accounts,
    onboarding_campaigns,
    get_onboarding_touches,
)
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.warehouse import read_table, read_tables

# Maps each link's click label to its target milestone.
LINK_TASKS = {
    APP_CLICK: "link",
    WALLET_CLICK: "mobile_provision",
    PAY_BILL_CLICK: "repay",
}


def _get_earliest_milestones(
    spark: SparkSession, source: str, run_date: date | str
) -> DataFrame:
    """Return one row per new account, with each milestone's earliest date across source systems."""
    accounts = onboarding_accounts(spark, source, run_date=run_date)
    return load_milestones(
        spark, source, accounts, replace(ONBOARDING_JOURNEY, merge_systems=True)
    )


def approved_merchant_coverage(
    spark: SparkSession,
    source: str,
    *,
    approved_merchants: Sequence[str] = ONBOARDING_JOURNEY.approved_merchants,
) -> DataFrame:
    """Rank merchants by accounts originated, to measure the approved list's coverage and find candidates to add."""
    merchant_accounts = read_table(spark, source, "account_card").filter(
        "application_channel = 'Merchant'"
    )
    normalized_accounts = merchant_accounts.withColumn(
        "originating_merchant", strip_country_markers("top_dealer_name")
    )
    merchants = frequencies(
        normalized_accounts, "originating_merchant", into="accounts"
    )
    ranked = with_running_total(
        merchants,
        [F.desc("accounts"), F.asc_nulls_last("originating_merchant")],
        "accounts",
    )
    return ranked.select(
        *merchants.columns,
        is_true(F.col("originating_merchant").isin(*approved_merchants)).alias(
            "approved"
        ),
        "position",
        *alias_columns(
            share="accounts / total", cumulative_share="running_total / total"
        ),
    )


def onboarding_task_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count new accounts by how many of the four onboarding tasks they completed, per product and channel."""
    group_keys = ["crm_product", "application_channel"]
    return (
        with_progress(
            onboarding_accounts(spark, source),
            read_table(spark, source, "card_txn"),
            ONBOARDING_JOURNEY,
        )
        .groupBy(*group_keys, "task_done")
        .agg(
            *alias_columns(
                accounts="count(*)", control_accounts="count_if(control_group = 'Y')"
            )
        )
        .select(
            *group_keys,
            "task_done",
            "accounts",
            share_within("accounts", *group_keys).alias("share"),
            "control_accounts",
        )
    )


def onboarding_cohort_curves(
    spark: SparkSession,
    source: str,
    *,
    run_date: date | str = RUN_DATE,
    horizons: Sequence[int] = (7, 14, 30, 60),
) -> DataFrame:
    """Compute milestone completion rates per monthly cohort at each horizon, in days since account opening.

    An account is eligible for a horizon only once it has been open for that many days.
    """
    milestone_counts = {
        name: F.count_if(F.col(f"{name}_day") <= F.col("horizon"))
        for name in MILESTONES
    }
    return (
        _get_earliest_milestones(spark, source, run_date)
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .filter("days_on_book >= horizon")
        .groupBy(month_number("open_dt").alias("cohort"), "horizon")
        .agg(*alias_columns(eligible="count(*)", **milestone_counts))
        .unpivot(
            ["cohort", "horizon", "eligible"], list(MILESTONES), "milestone", "reached"
        )
        .select(
            format_month_number("cohort").alias("cohort"),
            "milestone",
            "horizon",
            "eligible",
            "reached",
        )
        .withColumn("rate", F.expr("reached / eligible"))
    )


def onboarding_welcome_timing(
    spark: SparkSession,
    source: str,
    *,
    run_date: date | str = RUN_DATE,
    first_day: int = 3,
    last_day: int = 6,
) -> DataFrame:
    """Classify the welcome email as early, on time, late or unsent for each account past its trigger window."""
    launches, events = read_tables(spark, source, "launch_state", "email_event")
    welcome_launches = ONBOARDING_PROGRAM.of(launches).filter(
        F.col("campaign_name").contains("Welcome")
    )
    campaigns = broadcast_if_small(welcome_launches.select("campaign_id").distinct())
    first_sends = (
        skew_join(
            events.filter("event_type = 'sent'"),
            campaigns,
            ["campaign_id"],
            "left_semi",
        )
        .groupBy(F.col(CUSTOMER_ID).alias(ACCOUNT_ID))
        .agg(cast_to_date(F.min("event_captured_dt")).alias("first_sent_dt"))
    )
    sent_day = F.col("sent_day")
    status = first_match(
        [
            ("early", sent_day < first_day),
            ("on_time", sent_day <= last_day),
            ("late", sent_day > last_day),
        ],
        "none",
    )
    return (
        onboarding_accounts(spark, source, run_date=run_date)
        .filter(F.col("days_on_book") > last_day)
        .join(first_sends, ACCOUNT_ID, "left")
        .select(
            ACCOUNT_ID,
            "first_sent_dt",
            F.datediff("first_sent_dt", "open_dt").alias("sent_day"),
        )
        .withColumn("status", status)
    )


def onboarding_click_followthrough(
    spark: SparkSession, source: str, *, days: int = 7
) -> DataFrame:
    """Compute the task completion rate within `days` days of the first link click, excluding prior completions."""
    clicks = read_table(spark, source, "email_event").filter("event_type = 'click'")
    link_actions = [
        action for action in ONBOARDING_ACTIONS if action.label in LINK_TASKS
    ]
    first_clicks = (
        get_onboarding_touches(
            clicks,
            broadcast_if_small(onboarding_campaigns(spark, source)),
            link_actions,
        )
        .groupBy(F.col(CUSTOMER_ID).alias(ACCOUNT_ID), "table_from")
        .agg(F.min("event_captured_dt").alias("clicked_on"))
    )
    completion_date = translate(
        "table_from",
        {link: F.col(MILESTONES[task]) for link, task in LINK_TASKS.items()},
    )
    lag_days = F.datediff(completion_date, "clicked_on")
    completion_counts = {
        "done_before": F.count_if(lag_days < 0),
        "done_in_week": F.count_if(lag_days.between(0, days)),
    }
    return (
        first_clicks.join(_get_earliest_milestones(spark, source, RUN_DATE), ACCOUNT_ID)
        .groupBy("table_from", "crm_product")
        .agg(*alias_columns(clickers="count(*)", **completion_counts))
        .withColumn("rate", F.expr("try_divide(done_in_week, clickers - done_before)"))
    )


def onboarding_holdout_lift(
    spark: SparkSession,
    source: str,
    *,
    run_date: date | str = RUN_DATE,
    days: int = ONBOARDING_JOURNEY.program_days,
) -> DataFrame:
    """Compare the milestone completion rates of treated and holdout accounts during the onboarding journey.

    Uses the mailer's group assignments and reports how many accounts in each group were actually emailed.
    Accounts whose planned emails have conflicting assignments, or that have been open for fewer than `days` days,
    are excluded. If every control was emailed there is no valid holdout, and `lift` is null.
    """
    contacts = read_table(spark, source, "onboarding_contact").withColumn(
        "campaign_code", F.lit("onboarding")
    )
    was_sent = F.bool_or(is_true(cast_to_date("sent_dt") <= date_literal(run_date)))
    assignments = (
        resolve_member_arms(contacts, mailed=was_sent)
        .filter("arm != 'unclear'")
        .withColumnRenamed(CUSTOMER_ID, ACCOUNT_ID)
    )
    milestone_flags = {name: flag(F.col(f"{name}_day") <= days) for name in MILESTONES}
    accounts = (
        _get_earliest_milestones(spark, source, run_date)
        .filter(F.col("days_on_book") >= days)
        .join(assignments, ACCOUNT_ID)
        .select("mailed", *alias_columns(treated="arm = 'treated'", **milestone_flags))
        .unpivot(["treated", "mailed"], list(MILESTONES), "milestone", "reached")
    )
    mailed_counts = alias_columns(
        mailed_treated="count_if(mailed AND treated)",
        mailed_control="count_if(mailed AND NOT treated)",
    )
    return compare_groups(
        accounts, ["milestone"], "reached", *mailed_counts
    ).selectExpr(
        *("milestone", "n_treated", "n_control", "mailed_treated", "mailed_control"),
        *("mean_treated AS treated_rate", "mean_control AS control_rate"),
        *(
            f"if(mailed_control < n_control, {metric}, NULL) AS {metric}"
            for metric in ("lift", "std_error")
        ),
    )


def onboarding_email_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count recipients per onboarding email and action, with the rate among all recipients of that email.

    Customers with an action but no send, including nearly all skipped ones, are counted separately in `without_send`.
    """
    steps = broadcast_if_small(
        onboarding_campaigns(spark, source).drop("campaign_name").distinct()
    )
    touches = get_onboarding_touches(
        read_table(spark, source, "email_event"), steps, ONBOARDING_ACTIONS
    )
    sent_count = F.max(
        F.when(F.col("table_from") == EMAIL_SENT, F.col("customers")).otherwise(0)
    )
    was_sent = F.array_contains("actions", EMAIL_SENT)
    return (
        skew_join(touches, steps, ["campaign_id"])
        .groupBy("campaign_group", CUSTOMER_ID)
        .agg(F.collect_set("table_from").alias("actions"))
        .withColumn("table_from", F.explode("actions"))
        .groupBy("campaign_group", "table_from")
        .agg(
            *alias_columns(
                customers=F.count_if(was_sent), without_send=F.count_if(~was_sent)
            )
        )
        .withColumn("sent", sent_count.over(Window.partitionBy("campaign_group")))
        .withColumn("rate", F.try_divide("customers", "sent"))
    )
