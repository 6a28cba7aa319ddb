"""Read published audiences by path or catalog name, as any downstream consumer would."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.joins import union_by_name
from offerloom.operators.seeds import is_seed
from offerloom.sources.files import Files
from offerloom.sources.schemas import CUSTOMER_ID, SCHEMAS
from offerloom.sources.warehouse import CATALOG_PREFIX, read_table

AUDIENCE_SUFFIX = "_audience"


def resolve_location(table: str, target: str) -> str:
    """Resolve a bare table name against `target`. A path or `catalog:<database>.<table>` is returned unchanged."""
    if "/" in table or table.startswith(CATALOG_PREFIX):
        return table
    return (
        f"{target}.{table}"
        if target.startswith(CATALOG_PREFIX)
        else f"{target}/{table}"
    )


def read_audience(spark: SparkSession, location: str) -> DataFrame:
    """Read an audience, including seed rows. A missing `campaign_id` column is derived from the table name."""
    try:
        in_catalog = location.startswith(CATALOG_PREFIX)
        df = (
            spark.table(location.removeprefix(CATALOG_PREFIX))
            if in_catalog
            else spark.read.parquet(location)
        )
    except AnalysisException as exc:
        raise FileNotFoundError(
            f"no audience has been published as {location}"
        ) from exc
    campaign_id = re.split(r"[/.]", location.rstrip("/"))[-1].removesuffix(
        AUDIENCE_SUFFIX
    )
    return (
        df
        if "campaign_id" in df.columns
        else df.withColumn("campaign_id", F.lit(campaign_id))
    )


def to_campaign_attributes(audience: DataFrame) -> DataFrame:
    """Conform an audience to the `campaign_attribute` schema. Missing columns and blank thresholds become null."""
    df = audience.withColumnRenamed("campaign_id", "campaign_code")
    columns = [
        (F.col(field.name) if field.name in df.columns else F.lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in SCHEMAS["campaign_attribute"]
    ]
    return df.select(*columns)


def read_audience_members(
    spark: SparkSession, source: str, published: str | None
) -> DataFrame:
    """Read the members of all audiences in the `published` target or, if unset, those the external system reports."""
    if not published:
        return read_table(spark, source, "campaign_attribute")
    if published.startswith(CATALOG_PREFIX):
        names = [
            table.name
            for table in spark.catalog.listTables(
                published.removeprefix(CATALOG_PREFIX)
            )
        ]
    else:
        names = Files(spark, published).names(published)
    tables = [
        read_audience(spark, resolve_location(name, published))
        for name in names
        if name.endswith(AUDIENCE_SUFFIX)
    ]
    # Skip the onboarding audience: it belongs to no campaign and is keyed by account instead of customer.
    if not (
        audiences := [
            to_campaign_attributes(table.filter(~is_seed()))
            for table in tables
            if CUSTOMER_ID in table.columns
        ]
    ):
        raise FileNotFoundError(f"no audience has been published to {published}")
    return union_by_name(audiences)
