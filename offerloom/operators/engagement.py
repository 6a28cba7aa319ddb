"""Campaign engagement: launches, customer actions, first touches and their attribution to audience members."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.dates import Period, cast_to_date, parse_date_strict
from offerloom.functions.rules import Rule, first_match, translate
from offerloom.functions.text import campaign_group, campaign_type, is_valid_member_id
from offerloom.operators.joins import broadcast_if_small, skew_join, union_by_name
from offerloom.sources.schemas import CUSTOMER_ID

ActionLabels = Mapping[str, Mapping[str, str]]

# The label for each action timestamp column, per channel. The numeric prefixes set the sort order on dashboards.
ACTION_LABELS: ActionLabels = {
    "email": {
        "sent_dt": "1. email sent",
        "skipped_dt": "00. email skipped",
        "first_opened_dt": "2. email open",
        "first_activated_dt": "3. email activate",
        "first_bounce_dt": "6. email bounce",
        "first_optout_dt": "7. email opt_out",
    },
    "sms": {
        "sent_dt": "4. sms sent",
        "skipped_dt": "01. sms skipped",
        "first_activated_dt": "5. sms activate",
        "first_optout_dt": "8. sms opt_out",
    },
}
ACTION_TIME_COLUMNS = tuple(ACTION_LABELS["email"])

# A launch is valid if it is complete or sent, and is not a test.
VALID_LAUNCH = "launch_status IN ('C', 'S') AND launch_type IN ('S', 'P', 'R')"

NAME_COLUMNS = ("campaign_name", "campaign_type", "campaign_group")
SPEND_RESULT_COLUMNS = (
    "spend_up_to_date",
    "spending_post30days",
    "spending_post60days",
    "spending_post90days",
)
FLAG_RESULT_COLUMNS = (
    "spend_or_not_flag",
    "spend_qualified_flag",
    "offer_activated_flag",
    "email_opened_flag",
    "offer_qualified_flag",
)
CAMPAIGN_WINDOW_COLUMNS = ("campaign_start_date", "campaign_end_date")


@dataclass(frozen=True)
class Program:
    """The marketing strategy and program name that identify a group of campaigns on the mailing platform."""

    strategy: str
    name: str

    def matches(self) -> Column:
        return (F.col("marketing_strategy") == self.strategy) & (
            F.col("marketing_program") == self.name
        )

    def of(self, df: DataFrame) -> DataFrame:
        return df.filter(self.matches())


@dataclass(frozen=True)
class Report:
    """Configuration for selecting a campaign's contacts and labelling its members.

    By default, selects the `program` contacts sent during `period`. With a `launch_group`, selects
    all contacts, sent or not, for that group's campaigns whose latest launch falls in `period`.
    """

    campaign_code: str
    program: Program
    period: Period
    threshold_names: Mapping[str, str]
    subsegment: str = "subseg"
    launch_group: str | None = None
    action_labels: ActionLabels = field(default_factory=lambda: ACTION_LABELS)
    fixed: Mapping[str, str] = field(default_factory=dict)


def get_action_labels(time_col: str, labels: ActionLabels = ACTION_LABELS) -> list[str]:
    """Return the label for an action timestamp column from each channel that defines it."""
    return [
        channel_labels[time_col]
        for channel_labels in labels.values()
        if time_col in channel_labels
    ]


def with_name_parts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"campaign_type": campaign_type(), "campaign_group": campaign_group()}
    )


def get_launched_campaigns(launches: DataFrame, program: Program) -> DataFrame:
    """Return the latest valid launch date for each campaign ID and name in a program."""
    return (
        program.of(launches)
        .filter(VALID_LAUNCH)
        .groupBy("campaign_id", "campaign_name")
        .agg(cast_to_date(F.max("launch_completed_dt")).alias("launch_date"))
    )


def get_report_launches(launches: DataFrame, report: Report) -> DataFrame:
    """Return the campaigns in the report's launch group whose latest launch falls in the report period."""
    campaigns = with_name_parts(get_launched_campaigns(launches, report.program))
    return campaigns.filter(
        (F.col("campaign_group") == report.launch_group)
        & report.period.has_day("launch_date")
    )


def unpivot_contact_actions(
    contacts: DataFrame,
    passthrough_cols: Sequence[str],
    labels: ActionLabels = ACTION_LABELS,
) -> DataFrame:
    """Unpivot contacts to one row per recorded action, with its date and label, in one pass over all channels."""
    time_cols = list(
        dict.fromkeys(
            time_col
            for channel_labels in labels.values()
            for time_col in channel_labels
        )
    )
    label = first_match(
        (translate("_action", channel_labels), F.col("channel") == channel)
        for channel, channel_labels in labels.items()
    )
    return (
        contacts.unpivot(
            [CUSTOMER_ID, "channel", *passthrough_cols], time_cols, "_action", "_time"
        )
        .filter("_time IS NOT NULL")
        .select(
            CUSTOMER_ID,
            cast_to_date("_time").alias("event_captured_dt"),
            label.alias("table_from"),
            *passthrough_cols,
        )
        .filter("table_from IS NOT NULL")
    )


def get_campaign_actions(
    contacts: DataFrame, labels: ActionLabels = ACTION_LABELS
) -> DataFrame:
    """Apply `unpivot_contact_actions`, including each contact's campaign ID, name, type and group."""
    return unpivot_contact_actions(
        with_name_parts(contacts), ["campaign_id", *NAME_COLUMNS], labels
    )


def get_report_actions(
    contacts: DataFrame, launches: DataFrame | None, report: Report
) -> DataFrame:
    """Return the actions for a report's contacts. `launches` is required only if the report has a launch group."""
    if report.launch_group is None:
        return get_campaign_actions(
            report.program.of(contacts).filter(report.period.has_time("sent_dt")),
            report.action_labels,
        )
    campaigns = broadcast_if_small(get_report_launches(launches, report))
    campaign_contacts = skew_join(
        contacts.drop("campaign_name"), campaigns, ["campaign_id"]
    )
    return unpivot_contact_actions(
        campaign_contacts,
        ["campaign_id", "launch_date", *NAME_COLUMNS],
        report.action_labels,
    )


def get_report_members(attributes: DataFrame, report: Report) -> DataFrame:
    """Return the campaign's members with valid IDs, adding `subsegment` and parsing the campaign window dates."""
    return attributes.filter(
        (F.col("campaign_code") == report.campaign_code) & is_valid_member_id()
    ).withColumns(
        {
            "subsegment": F.col(report.subsegment),
            **{column: parse_date_strict(column) for column in CAMPAIGN_WINDOW_COLUMNS},
            **{column: F.lit(value) for column, value in report.fixed.items()},
        }
    )


def label_segments(attributes: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Return each distinct campaign, `subsegment` and offer with its `threshold_name` display label."""

    def map_by_campaign(values: Sequence[Column]) -> Column:
        return translate(
            "campaign_code",
            {report.campaign_code: value for report, value in zip(reports, values)},
        )

    subsegment = map_by_campaign([F.col(report.subsegment) for report in reports])
    threshold_name = map_by_campaign(
        [translate("subsegment", report.threshold_names) for report in reports]
    )
    return (
        attributes.filter(
            F.col("campaign_code").isin([report.campaign_code for report in reports])
        )
        .select("campaign_code", subsegment.alias("subsegment"), "offer")
        .distinct()
        .withColumn("threshold_name", threshold_name.cast("string"))
    )


def join_actions_in_window(
    members: DataFrame, actions: DataFrame, join_keys: Sequence[str] = (CUSTOMER_ID,)
) -> DataFrame:
    """Join each member to the actions within their campaign window, adding `days_to_action` since its start."""
    start, end = map(F.col, CAMPAIGN_WINDOW_COLUMNS)
    return (
        skew_join(members, actions, join_keys)
        .filter(F.col("event_captured_dt").between(start, end))
        .withColumn("days_to_action", F.datediff("event_captured_dt", start))
    )


def join_actions_keeping_controls(members: DataFrame, actions: DataFrame) -> DataFrame:
    """Union the result of `join_actions_in_window` with the control members who have no actions at all."""
    active_customers = actions.select(CUSTOMER_ID).distinct()
    unmatched_controls = skew_join(
        members.filter("control_group = 'Y'"),
        active_customers,
        [CUSTOMER_ID],
        "left_anti",
    )
    # Use a sort-merge join: the contact history is clustered by campaign, so a broadcast join would
    # concentrate all the work in the few tasks that scan this campaign's contacts.
    return union_by_name(
        [join_actions_in_window(members.hint("merge"), actions), unmatched_controls]
    )


def attribute_actions(
    attributes: DataFrame, actions: DataFrame, report: Report
) -> DataFrame:
    """Build the campaign report: members with their in-window actions, plus controls with no actions.

    Treated members with no actions never received the campaign and are excluded. A sub-segment with
    several offers has its rows duplicated once per offer, which the report job lists in its findings.
    """
    member_actions = join_actions_keeping_controls(
        get_report_members(attributes, report), actions
    )
    labels = broadcast_if_small(
        label_segments(attributes, [report]).select("subsegment", "threshold_name")
    )
    return skew_join(member_actions, labels, ["subsegment"], "left").select(
        *actions.columns,
        "subsegment",
        "offer",
        "crm_product",
        "crm_product_variant",
        *CAMPAIGN_WINDOW_COLUMNS,
        *SPEND_RESULT_COLUMNS,
        *FLAG_RESULT_COLUMNS,
        "control_group",
        "days_to_action",
        "threshold_name",
    )


def get_first_touches(events: DataFrame, action_rules: Sequence[Rule]) -> DataFrame:
    """Return the earliest event date per customer, campaign and action. One event may match several actions."""
    labels = F.array(
        *[F.when(F.expr(condition), label) for label, condition in action_rules]
    )
    return (
        events.filter("event_captured_dt IS NOT NULL")
        .select(
            CUSTOMER_ID,
            "campaign_id",
            "event_captured_dt",
            F.explode(labels).alias("table_from"),
        )
        .filter("table_from IS NOT NULL")
        .groupBy(CUSTOMER_ID, "campaign_id", "table_from")
        .agg(cast_to_date(F.min("event_captured_dt")).alias("event_captured_dt"))
    )
