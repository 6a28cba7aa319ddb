"""Entry point for the daily rebuild of the journey and report tables."""

from __future__ import annotations

import functools
import graphlib
import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.campaigns import RUN_DATE
from offerloom.functions.rules import alias_columns
from offerloom.operators.joins import union_by_name
from offerloom.plans.audiences.publication import configured_campaign_audience
from offerloom.plans.engagement.configured import (
    ConfiguredReport,
    publish_configured_report,
)
from offerloom.plans.engagement.reports import (
    golden_campaign_report,
    rate_campaign_report,
    travel_campaign_report,
)
from offerloom.plans.onboarding.daily import (
    onboarding_audience,
    onboarding_email_log,
    onboarding_milestones,
)
from offerloom.session import run_concurrently
from offerloom.sources.schemas import ACCOUNT_ID, BIGINT, CUSTOMER_ID, TEXT, columns
from offerloom.sources.scratch import output_location
from offerloom.sources.tables import empty_dataframe, output_table

ARCHIVE_TAG = "archive"
EXAMPLE_REPORT = "boost_report.toml"
SUMMARY_SCHEMA = columns(model=TEXT, row_count=BIGINT, customers=BIGINT)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A job that overwrites `table` (default: the job's name). It is passed `settings`, plus the run date if `dated`."""

    job: Callable[..., DataFrame]
    id_column: str = CUSTOMER_ID
    needs: tuple[str, ...] = ()
    dated: bool = False
    tags: Sequence[str] = ("daily",)
    table: str | None = None
    settings: Mapping[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.table or self.job.__name__


DAILY_MODELS = (
    Model(onboarding_audience, ACCOUNT_ID, dated=True),
    Model(
        onboarding_milestones, ACCOUNT_ID, needs=("onboarding_audience",), dated=True
    ),
    Model(onboarding_email_log),
    Model(golden_campaign_report),
    Model(travel_campaign_report),
    Model(rate_campaign_report),
)


class UpstreamFailedError(Exception):
    """Raised when a model is skipped because an upstream dependency failed."""


def daily_model_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_date: date | str = RUN_DATE,
    archive: Sequence[str] = (),
    reports: Sequence[Mapping[str, Any] | str] = (),
) -> DataFrame:
    """Rebuild the six daily tables and any additional `reports`, and return row and customer counts per table.

    Each report is a config mapping or a TOML file path. An incomplete config or a missing audience
    fails the run before any table is overwritten. Models listed in `archive` are tagged as archived
    for this run: they are skipped and their tables are left unchanged.
    """
    target, models = output_location(spark, target), list(DAILY_MODELS)
    for report in map(ConfiguredReport.of, reports):
        if any(model.name == report.name for model in models):
            raise ValueError(f"there already is a model {report.name}")
        if ARCHIVE_TAG not in report.tags and report.name not in archive:
            report.members(spark, target)
        settings = {"report": report}
        models.append(
            Model(
                publish_configured_report,
                tags=report.tags,
                table=report.name,
                settings=settings,
            )
        )
    if unknown := set(archive) - {model.name for model in models}:
        raise ValueError(f"there are no such models to archive: {sorted(unknown)}")
    models = [
        replace(model, tags=(ARCHIVE_TAG,)) if model.name in archive else model
        for model in models
    ]
    return run_models(spark, source, target, models, run_date)


def configured_campaign_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    report: Mapping[str, Any] | str | None = None,
) -> DataFrame:
    """Build one configured `report`, skipping all other daily models, and return the rows that have an action.

    Defaults to the bundled example report, whose audience is published first if missing from the target.
    """
    target = output_location(spark, target)
    if report is None:
        report = tomllib.loads(
            (resources.files(__package__) / EXAMPLE_REPORT).read_text(encoding="utf-8")
        )
        if not output_table(spark, target, report["audience"]).exists():
            configured_campaign_audience(spark, source, target)
    daily_model_run(
        spark,
        source,
        target,
        archive=[model.name for model in DAILY_MODELS],
        reports=[report],
    )
    return (
        output_table(spark, target, ConfiguredReport.of(report).name)
        .read()
        .filter("table_from IS NOT NULL")
    )


def run_models(
    spark: SparkSession,
    source: str,
    target: str,
    models: Sequence[Model],
    run_date: date | str,
) -> DataFrame:
    """Rebuild models not tagged 'archive' in dependency order, and return row and customer counts per table.

    A failure skips only downstream models and is raised at the end of the run. Each table is
    fully overwritten, so an interrupted or failed run is safe to retry.
    """
    active_models = {
        model.name: model for model in models if ARCHIVE_TAG not in model.tags
    }
    if unknown := {name for model in active_models.values() for name in model.needs} - {
        model.name for model in models
    }:
        raise ValueError(f"unknown models are needed: {sorted(unknown)}")
    failures: dict[str, Exception] = {}

    def build_model(model: Model) -> None:
        try:
            if failed_upstream := [name for name in model.needs if name in failures]:
                raise UpstreamFailedError(
                    f"{model.name} needs {', '.join(failed_upstream)}"
                )
            model.job(
                spark,
                source,
                target,
                **model.settings,
                **({"run_date": run_date} if model.dated else {}),
            )
        except Exception as exc:
            log.error("%s was not rebuilt: %s", model.name, exc)
            failures[model.name] = exc

    sorter = graphlib.TopologicalSorter(
        {
            name: active_models.keys() & model.needs
            for name, model in active_models.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        run_concurrently(
            spark,
            *[functools.partial(build_model, active_models[name]) for name in ready],
        )
        sorter.done(*ready)
    if failures:
        raise ExceptionGroup(
            f"not rebuilt: {', '.join(sorted(failures))}", list(failures.values())
        )
    materialized_models = [
        model for model in models if output_table(spark, target, model.name).exists()
    ]
    return union_by_name(
        [
            empty_dataframe(spark, SUMMARY_SCHEMA),
            *[_summarize_model(spark, target, model) for model in materialized_models],
        ]
    )


def _summarize_model(spark: SparkSession, target: str, model: Model) -> DataFrame:
    df = output_table(spark, target, model.name).read()
    return df.agg(
        *alias_columns(
            model=F.lit(model.name),
            row_count="count(*)",
            customers=F.count_distinct(model.id_column),
        )
    )
