"""Daily campaign reports and the intermediate tables they are built from."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerloom.campaigns import GOLDEN_REPORT, RATE_REPORT, REPORTS, TRAVEL_REPORT
from offerloom.functions.dates import Period
from offerloom.operators.engagement import (
    CAMPAIGN_WINDOW_COLUMNS,
    Program,
    Report,
    attribute_actions,
    label_segments,
    get_campaign_actions,
    get_report_actions,
    get_report_launches,
    get_report_members,
)
from offerloom.operators.summaries import frequencies, find_duplicate_keys
from offerloom.plans.findings import publish
from offerloom.session import run_concurrently
from offerloom.sources.schemas import CUSTOMER_ID
from offerloom.sources.scratch import materialize
from offerloom.sources.warehouse import read_table, read_tables


def engagement_long(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the full contact history to one row per contact and action, the format that dashboards need."""
    return get_campaign_actions(read_table(spark, source, "contact_history"))


def travel_launches(spark: SparkSession, source: str) -> DataFrame:
    """Return the travel program's campaigns whose latest non-test launch falls in the campaign quarter."""
    return get_report_launches(read_table(spark, source, "launch_state"), TRAVEL_REPORT)


def segment_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the report label for each sub-segment. If `offers` exceeds 1, its report rows are duplicated."""
    labels = label_segments(read_table(spark, source, "campaign_attribute"), REPORTS)
    return labels.withColumn(
        "offers", F.count("*").over(Window.partitionBy("campaign_code", "subsegment"))
    )


def publish_report(
    spark: SparkSession, source: str, report: Report, target: str | None = None
) -> DataFrame:
    """Replace the table `<campaign_code>_campaign_report`. Its findings name what repeats or loses rows in it."""
    attributes, contacts = read_tables(
        spark, source, "campaign_attribute", "contact_history"
    )
    launches = (
        read_table(spark, source, "launch_state") if report.launch_group else None
    )
    # Materialize the campaign's rows: they are a small subset of both tables and are reused several times.
    members, actions = run_concurrently(
        spark,
        lambda: materialize(
            attributes.filter(F.col("campaign_code") == report.campaign_code)
        ),
        lambda: materialize(get_report_actions(contacts, launches, report)),
    )
    reversed_windows = get_report_members(members, report).filter(
        "campaign_end_date < campaign_start_date"
    )
    findings = {
        "sub-segment with several offers": find_duplicate_keys(
            label_segments(members, [report]), "subsegment"
        ),
        "member whose end precedes the start": frequencies(
            reversed_windows, CUSTOMER_ID, *CAMPAIGN_WINDOW_COLUMNS
        ),
    }
    if report.launch_group:
        findings["campaign with several names"] = find_duplicate_keys(
            get_report_launches(launches, report), "campaign_id"
        )
    report_df = attribute_actions(members, actions, report)
    return publish(
        spark, target, f"{report.campaign_code}_campaign_report", report_df, findings
    )


def golden_campaign_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    strategy: str = GOLDEN_REPORT.program.strategy,
    program: str = GOLDEN_REPORT.program.name,
    start: date | str = GOLDEN_REPORT.period.start,
    end: date | str = GOLDEN_REPORT.period.end,
) -> DataFrame:
    """Rebuild the spend-and-get report: each member with their actions on contacts sent from `start` to `end`."""
    report = replace(
        GOLDEN_REPORT, program=Program(strategy, program), period=Period(start, end)
    )
    return publish_report(spark, source, report, target)


def travel_campaign_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    strategy: str = TRAVEL_REPORT.program.strategy,
    program: str = TRAVEL_REPORT.program.name,
    campaign_group: str = TRAVEL_REPORT.launch_group,
    start: date | str = TRAVEL_REPORT.period.start,
    end: date | str = TRAVEL_REPORT.period.end,
) -> DataFrame:
    """Rebuild the travel report: each member with their actions on campaigns launched from `start` to `end`."""
    report = replace(
        TRAVEL_REPORT,
        program=Program(strategy, program),
        period=Period(start, end),
        launch_group=campaign_group,
    )
    return publish_report(spark, source, report, target)


def rate_campaign_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    strategy: str = RATE_REPORT.program.strategy,
    program: str = RATE_REPORT.program.name,
    start: date | str = RATE_REPORT.period.start,
    end: date | str = RATE_REPORT.period.end,
) -> DataFrame:
    """Rebuild the interest-rate report by arm: each member with their actions on contacts sent in the date range."""
    report = replace(
        RATE_REPORT, program=Program(strategy, program), period=Period(start, end)
    )
    return publish_report(spark, source, report, target)


def campaign_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    campaign: str,
    strategy: str,
    program: str,
    start: date | str,
    end: date | str,
    subsegment: str = "subseg",
    threshold_names: Mapping[str, str] | None = None,
    campaign_group: str | None = None,
) -> DataFrame:
    """Rebuild the report for a custom campaign: each member with their actions on the program's contacts.

    Contacts are included if they were sent from `start` to `end` or, when `campaign_group` is set, if their
    campaign was last launched in that range. `threshold_names` maps each `subsegment` value to its display label.
    """
    labels = threshold_names or {}
    report = Report(
        campaign,
        Program(strategy, program),
        Period(start, end),
        labels,
        subsegment,
        campaign_group,
    )
    return publish_report(spark, source, report, target)
