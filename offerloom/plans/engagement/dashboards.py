"""Funnels, curves and rates for the campaign dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerloom.campaigns import (
    CAMPAIGN_PERIODS,
    CAMPAIGN_REPORTS,
    GOLDEN_AUDIENCE,
    REPORTS,
)
from offerloom.functions.dates import cast_to_date, month_number, format_month_number
from offerloom.functions.rules import first_match, alias_columns
from offerloom.functions.text import is_valid_recipient_id
from offerloom.operators.engagement import (
    CAMPAIGN_WINDOW_COLUMNS,
    Report,
    join_actions_in_window,
    get_action_labels,
    get_report_actions,
    get_report_members,
)
from offerloom.operators.joins import union_by_name
from offerloom.operators.summaries import get_first_per_key, frequencies, share_within
from offerloom.operators.wash import BOTH_OPT_INS
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.warehouse import read_table, read_tables

# Maps each output column to the response event type it counts.
RESPONSES = {
    "opened": "open",
    "clicked": "click",
    "bounced": "bounce",
    "opted_out": "opt_out",
}

# A sketch of 2 ** 13 registers estimates a distinct count with a standard error of about 1.2%.
SKETCH_BITS = 13


def _get_treated_actions(
    spark: SparkSession, source: str, reports: Sequence[Report]
) -> DataFrame:
    """Return the report rows for treated members, deduplicating members first to avoid join fan-out."""
    attributes, contacts = read_tables(
        spark, source, "campaign_attribute", "contact_history"
    )
    launches = (
        read_table(spark, source, "launch_state")
        if any(report.launch_group for report in reports)
        else None
    )
    join_keys = ["campaign_code", CUSTOMER_ID]
    members = union_by_name(
        get_report_members(attributes, report) for report in reports
    ).filter("control_group = 'N'")
    actions = union_by_name(
        get_report_actions(contacts, launches, report).withColumn(
            "campaign_code", F.lit(report.campaign_code)
        )
        for report in reports
    )
    return join_actions_in_window(
        members.select(*join_keys, "subsegment", *CAMPAIGN_WINDOW_COLUMNS).distinct(),
        actions.select(*join_keys, "event_captured_dt", "table_from"),
        join_keys,
    )


def campaign_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count treated customers at each step from send to activation or opt-out, with the rate among those reached."""
    segment_keys = ["campaign_code", "subsegment"]
    # Emit an extra null step for a send on either channel, so reach is counted in the same aggregation.
    was_sent = F.col("table_from").isin(get_action_labels("sent_dt"))
    steps = F.when(was_sent, F.array("table_from", F.lit(None))).otherwise(
        F.array("table_from")
    )
    reached_count = F.sum(
        F.when(F.col("table_from").isNull(), F.col("customers"))
    ).over(Window.partitionBy(*segment_keys))
    return (
        _get_treated_actions(spark, source, REPORTS)
        .select(*segment_keys, CUSTOMER_ID, F.explode(steps).alias("table_from"))
        .groupBy(*segment_keys, "table_from")
        .agg(F.count_distinct(CUSTOMER_ID).alias("customers"))
        .withColumn("reached", F.zeroifnull(reached_count))
        .filter("table_from IS NOT NULL")
        .withColumn("rate", F.try_divide("customers", "reached"))
    )


def days_to_activation_curve(
    spark: SparkSession, source: str, *, campaign: str = GOLDEN_AUDIENCE.campaign_id
) -> DataFrame:
    """Count daily and cumulative activations per sub-segment since the campaign start, for scheduling reminders."""
    days_to_activation = F.when(
        F.col("table_from").isin(get_action_labels("first_activated_dt")),
        F.col("days_to_action"),
    )
    customers = (
        _get_treated_actions(spark, source, [CAMPAIGN_REPORTS[campaign]])
        .groupBy("subsegment", CUSTOMER_ID)
        .agg(F.min(days_to_activation).alias("first_day"))
    )
    return (
        frequencies(customers, "subsegment", "first_day")
        .withColumn(
            "days_to_action",
            F.explode(F.sequence(F.lit(0), F.lit(CAMPAIGN_PERIODS[campaign].days - 1))),
        )
        .groupBy("subsegment", "days_to_action")
        .agg(
            *alias_columns(
                activations="sum(if(first_day = days_to_action, n, 0))",
                cumulative="sum(if(first_day <= days_to_action, n, 0))",
                customers="sum(n)",
            )
        )
        .withColumn("cumulative_rate", F.expr("cumulative / customers"))
        .drop("customers")
    )


def treatment_dropoff(
    spark: SparkSession, source: str, *, campaign: str = GOLDEN_AUDIENCE.campaign_id
) -> DataFrame:
    """Count treated members by send outcome, to show why some were never contacted and are missing from the report."""
    report = CAMPAIGN_REPORTS[campaign]
    members, contacts, eligibility = read_tables(
        spark, source, "campaign_attribute", "contact_history", "account_eligibility"
    )
    treated_members = (
        get_report_members(members, report)
        .filter("control_group = 'N'")
        .select(CUSTOMER_ID, "crm_product")
        .distinct()
    )
    send_attempts = (
        report.program.of(contacts)
        .groupBy(CUSTOMER_ID)
        .agg(
            *[
                F.bool_or(report.period.has_time(f"{action}_dt")).alias(action)
                for action in ("sent", "skipped")
            ]
        )
    )
    opt_in_flags = eligibility.groupBy(F.col(ACCOUNT_ID).alias(CUSTOMER_ID)).agg(
        *alias_columns(opted_in=f"bool_or({BOTH_OPT_INS})")
    )
    outcome = first_match(
        [("sent", "sent"), ("skipped", "skipped"), ("not_contacted", "opted_in")],
        "no_optin",
    )
    outcomes = (
        treated_members.join(send_attempts, CUSTOMER_ID, "left")
        .join(opt_in_flags, CUSTOMER_ID, "left")
        .withColumn("outcome", outcome)
    )
    counts = frequencies(outcomes, "crm_product", "outcome", into="members")
    return counts.withColumn("share", share_within("members", "crm_product"))


def email_campaign_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute recipient counts, response counts and rates for each email campaign, under its latest name."""
    events, launches = read_tables(spark, source, "email_event", "launch_state")
    latest_first = [
        F.desc_nulls_last("launch_completed_dt"),
        F.asc_nulls_last("campaign_name"),
    ]
    campaign_names = get_first_per_key(launches, ["campaign_id"], latest_first).select(
        "campaign_id", "campaign_name"
    )
    event_types = {"sent": "sent", **RESPONSES}
    return (
        events.filter(F.col("campaign_id").isNotNull() & is_valid_recipient_id())
        .groupBy("campaign_id", CUSTOMER_ID)
        .agg(
            *[
                F.bool_or(F.col("event_type") == event_type).alias(name)
                for name, event_type in event_types.items()
            ]
        )
        .groupBy("campaign_id")
        .agg(
            *[
                F.count_if(F.col("sent") & F.col(name)).alias(name)
                for name in event_types
            ]
        )
        .join(campaign_names, "campaign_id", "left")
        .select("campaign_id", "campaign_name", *event_types)
        .withColumns(
            {
                "open_rate": F.try_divide("opened", "sent"),
                "click_rate": F.try_divide("clicked", "sent"),
            }
        )
    )


def contact_pressure(spark: SparkSession, source: str) -> DataFrame:
    """Compute the opt-out rate by number of campaigns sent to a customer in a week, for setting a frequency cap.

    Weeks run from Monday to Sunday.
    """
    event_date = cast_to_date("event_captured_dt")
    return (
        read_table(spark, source, "email_event")
        .filter(
            is_valid_recipient_id()
            & F.col("event_type").isin("sent", "opt_out")
            & event_date.isNotNull()
        )
        .select(
            CUSTOMER_ID,
            F.date_sub(event_date, F.weekday(event_date)).alias("week"),
            "campaign_id",
            "event_type",
        )
        .distinct()
        .groupBy(CUSTOMER_ID, "week")
        .agg(
            *alias_columns(
                campaigns="count_if(event_type = 'sent')",
                opted_out="bool_or(event_type = 'opt_out')",
            )
        )
        .filter("campaigns > 0")
        .groupBy("campaigns")
        .agg(*alias_columns(customer_weeks="count(*)", opt_outs="count_if(opted_out)"))
        .withColumn("opt_out_rate", F.expr("opt_outs / customer_weeks"))
    )


def approx_campaign_reach(spark: SparkSession, source: str) -> DataFrame:
    """Count events and approximate distinct customers per event type, campaign and month; null keys mark subtotals.

    Events are scanned once to build a HyperLogLog sketch per group, and subtotals merge those sketches.
    """
    events = read_table(spark, source, "email_event").dropna(
        subset=["campaign_id", "event_captured_dt"]
    )
    group_keys = ["event_type", "campaign_id", "event_month"]
    grouping_sets = [
        group_keys,
        ["event_type", "campaign_id"],
        ["event_type", "event_month"],
        ["event_type"],
    ]
    # Union each sketch with itself, because an unmerged sketch's estimate depends on input row order.
    approx_customers = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return (
        events.filter(is_valid_recipient_id())
        .withColumn("event_month", month_number("event_captured_dt"))
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                events="count(*)",
                sketch=F.hll_sketch_agg(F.xxhash64(CUSTOMER_ID), SKETCH_BITS),
            )
        )
        .groupingSets(grouping_sets, *group_keys)
        .agg(*alias_columns(events="sum(events)", sketch="hll_union_agg(sketch)"))
        .select(
            *group_keys[:2],
            *alias_columns(
                event_month=format_month_number("event_month"),
                events="events",
                customers=approx_customers,
            ),
        )
    )
