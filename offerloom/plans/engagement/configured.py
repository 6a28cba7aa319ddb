"""Config-driven engagement reports for new campaigns."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.dates import Period
from offerloom.functions.rules import translate
from offerloom.operators.engagement import (
    CAMPAIGN_WINDOW_COLUMNS,
    Program,
    Report,
    join_actions_keeping_controls,
    get_report_actions,
    get_report_members,
)
from offerloom.plans.audiences.specification import InvalidSpecificationError
from offerloom.sources.audiences import (
    to_campaign_attributes,
    resolve_location,
    read_audience,
)
from offerloom.sources.schemas import CUSTOMER_ID
from offerloom.sources.tables import output_table
from offerloom.sources.warehouse import read_table


@dataclass(frozen=True)
class ConfiguredReport:
    """Config for a report that joins a published `audience` to a program's contacts sent from `start` to `end`.

    `name` is the output table. `labels` maps values of the audience's `subsegment` column to display names.
    """

    name: str
    audience: str
    strategy: str
    program: str
    start: date | str
    end: date | str
    labels: Mapping[str, str]
    subsegment: str = "subseg"
    tags: Sequence[str] = ("daily",)

    def __post_init__(self):
        if empty_fields := [
            field
            for field, value in vars(self).items()
            if not value and field != "tags"
        ]:
            raise ValueError(f"the report needs a value for {', '.join(empty_fields)}")
        if not re.fullmatch(r"[A-Za-z]\w*", self.name) or self.name == self.audience:
            raise ValueError(f"{self.name!r} cannot be the name of the report's table")
        Period(self.start, self.end)

    @classmethod
    def of(cls, settings: Mapping[str, Any] | str) -> ConfiguredReport:
        """Create a report config from a settings mapping or the path to a TOML file."""
        try:
            is_path = isinstance(settings, str)
            return cls(
                **(
                    tomllib.loads(Path(settings).read_text(encoding="utf-8"))
                    if is_path
                    else settings
                )
            )
        except (TypeError, ValueError) as exc:
            raise InvalidSpecificationError(str(exc)) from exc

    def members(self, spark: SparkSession, target: str) -> DataFrame:
        """Read the published audience. Raise if it does not exist or lacks a column required for the join."""
        audience = read_audience(spark, resolve_location(self.audience, target))
        if missing_cols := {
            CUSTOMER_ID,
            "control_group",
            self.subsegment,
            *CAMPAIGN_WINDOW_COLUMNS,
        } - set(audience.columns):
            raise InvalidSpecificationError(
                f"{self.audience} lacks the columns {sorted(missing_cols)}"
            )
        return audience


def publish_configured_report(
    spark: SparkSession, source: str, target: str, *, report: ConfiguredReport
) -> DataFrame:
    """Replace the report's table: each member with their actions in the campaign's window, and untouched controls."""
    program = Program(report.strategy, report.program)
    period = Period(report.start, report.end)
    report_spec = Report(report.name, program, period, report.labels, report.subsegment)
    campaign_attributes = to_campaign_attributes(
        report.members(spark, target)
    ).withColumn("campaign_code", F.lit(report_spec.campaign_code))
    actions = get_report_actions(
        read_table(spark, source, "contact_history"), None, report_spec
    )
    rows = join_actions_keeping_controls(
        get_report_members(campaign_attributes, report_spec), actions
    ).select(
        *actions.columns,
        *(
            "subsegment",
            "offer",
            "crm_product",
            "crm_product_variant",
            *CAMPAIGN_WINDOW_COLUMNS,
            "seg",
            "control_group",
        ),
        "days_to_action",
        translate("subsegment", report.labels).cast("string").alias("threshold_name"),
    )
    return output_table(spark, target, report.name).replace(rows)
