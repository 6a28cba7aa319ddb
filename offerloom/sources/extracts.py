"""Dated CSV extracts in the layout the mailing platform collects: `<schema>/<table>_<yyyymmdd>.csv`."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.dates import as_date
from offerloom.operators.joins import union_by_name
from offerloom.sources.csv import read_csv, write_csv
from offerloom.sources.files import Files

# Staged and superseded extracts go in a sibling directory, `<outbox><suffix>`, so that they are never collected.
STAGING_SUFFIX = "_work"


class ExtractMismatchError(Exception):
    """Raised when a written extract does not match its source rows."""


def extract_path(schema: str, table: str, day: date | str) -> str:
    return f"{schema}/{table}_{as_date(day):%Y%m%d}.csv"


def write_extract(rows: DataFrame, outbox: str, path: str) -> int:
    """Write `rows` as CSV files in the directory `<outbox>/<path>` and return the row count.

    The extract is staged and verified before it is renamed into place, so an interruption never leaves a
    partial extract and a failure preserves the previous one. Since the previous extract may already have
    been collected, it is archived in the outbox's work directory as an audit record of what was sent.
    """
    spark = rows.sparkSession
    work_dir = outbox.rstrip("/") + STAGING_SUFFIX
    fs = Files(spark, outbox)
    with fs.staging_folder(work_dir) as staging_dir:
        staged_path = f"{staging_dir}/extract"
        write_csv(rows, staged_path)
        row_count = _verify_extract(
            rows, read_csv(spark, staged_path, rows.schema), path
        )
        fs.swap(
            staged_path,
            f"{outbox}/{path}",
            f"{work_dir}/superseded/{path}/{uuid.uuid4().hex}",
        )
    return row_count


def _verify_extract(source: DataFrame, extract: DataFrame, path: str) -> int:
    """Verify that the row counts and checksums over all columns match, and return the row count."""
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    checksum = F.hash(*source.columns, *[F.isnull(column) for column in source.columns])
    checksums = union_by_name(
        df.select(
            F.lit(side).alias("side"), checksum.cast("decimal(20,0)").alias("checksum")
        )
        for side, df in {"source": source, "extract": extract}.items()
    )
    totals = checksums.groupBy("side").agg(F.count("*"), F.sum("checksum"))
    stats_by_side = {side: stats for side, *stats in totals.collect()}
    expected = stats_by_side.get("source", [0, 0])
    actual = stats_by_side.get("extract", [0, 0])
    if expected != actual:
        raise ExtractMismatchError(
            f"{path} reads back as {actual[0]} rows that differ from the {expected[0]} written"
        )
    return expected[0]
