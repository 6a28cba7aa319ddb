"""Data quality findings for the reviewer who approves a job's output.

Findings never fail a job. They are written in full to `<table>_findings`, next to the output table,
in long format: the `check` name, the affected `subject` as JSON, and a count `n`.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.joins import union_by_name
from offerloom.session import run_concurrently
from offerloom.sources.scratch import output_location
from offerloom.sources.tables import output_table

MAX_LOGGED_PER_CHECK = 25

log = logging.getLogger(__name__)


def record_findings(
    spark: SparkSession,
    target: str | None,
    table_name: str,
    checks: Mapping[str, DataFrame],
) -> DataFrame:
    """Write each check's results. The last column is the count, and the other columns form the subject."""
    findings = union_by_name(
        check_df.select(
            F.lit(check_name).alias("check"),
            F.to_json(
                F.struct(*check_df.columns[:-1]), {"ignoreNullFields": "false"}
            ).alias("subject"),
            F.col(check_df.columns[-1]).cast("bigint").alias("n"),
        )
        for check_name, check_df in checks.items()
    )
    written_df = output_table(spark, target, f"{table_name}_findings").replace(findings)
    if log.isEnabledFor(logging.INFO):
        for check_name in checks:
            for finding in (
                written_df.filter(F.col("check") == check_name)
                .orderBy("subject")
                .take(MAX_LOGGED_PER_CHECK)
            ):
                log.info(
                    "%s, %s: %s %d", table_name, check_name, finding.subject, finding.n
                )
    return written_df


def publish(
    spark: SparkSession,
    target: str | None,
    table_name: str,
    df: DataFrame,
    findings: Mapping[str, DataFrame],
) -> DataFrame:
    """Overwrite a table and its findings, and return the written table."""
    target = output_location(spark, target)
    written_df, _ = run_concurrently(
        spark,
        lambda: output_table(spark, target, table_name).replace(df),
        lambda: record_findings(spark, target, table_name, findings),
    )
    return written_df
