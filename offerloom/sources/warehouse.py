"""Read source tables with their declared schemas.

A `source` is either a directory containing `<table>.parquet` (a file or a directory of files) for each
table, or `catalog:<database>` for tables registered in Spark's catalog.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from offerloom.sources.files import Files
from offerloom.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"

# By default Spark skips files a week older than the newest one it has seen. Raise the limit to include late files.
FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class SchemaMismatchError(Exception):
    """Raised when a declared column is missing from a stored table or has a different type."""


def qualified_table_name(location: str, table: str) -> str | None:
    """Return the qualified name of `table` if `location` is a catalog database, otherwise None."""
    location = str(location)
    if location.startswith(CATALOG_PREFIX):
        return f"{location.removeprefix(CATALOG_PREFIX)}.{table}"
    return None


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a warehouse table with its declared columns in schema order, regardless of partitioning."""
    verify_schema(spark, source, table)
    name = qualified_table_name(source, table)
    schema = SCHEMAS[table]
    df = (
        spark.table(name)
        if name
        else spark.read.schema(schema).parquet(f"{source}/{table}.parquet")
    )
    return df.to(schema)


def read_tables(spark: SparkSession, source: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, source, table) for table in tables]


def register_views(spark: SparkSession, source: str) -> None:
    """Register each warehouse table as a temporary view of the same name, for use in `spark.sql`."""
    for table in SCHEMAS:
        read_table(spark, source, table).createOrReplaceTempView(table)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    reader = spark.readStream.options(**FILE_AGE_OPTIONS)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a warehouse table as a stream that processes each file once, oldest first."""
    verify_schema(spark, source, table)
    reader = file_stream_reader(spark, files_per_batch)
    schema = SCHEMAS[table]
    path = f"{source}/{table}.parquet"
    if name := qualified_table_name(source, table):
        return reader.table(name).to(schema)
    if Files(spark, source).is_file(path):
        # A streaming source path must be a directory or a glob, so use a glob that matches only this file.
        path = f"{source}/{{{table}}}.parquet"
    return reader.schema(schema).parquet(path).to(schema)


def verify_schema(spark: SparkSession, source: str, table: str) -> None:
    """Raise `SchemaMismatchError` unless the table has all its declared columns and types, or has no files yet.

    A plain read would not detect a missing column: Parquet fills it with nulls, which exclude nobody
    from a mailing. As usual in Spark, a directory's schema is inferred from a single file.
    """
    name = qualified_table_name(source, table)
    path = f"{source}/{table}.parquet"
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[table]
    }
    try:
        actual_types = _column_types(
            spark.table(name) if name else spark.read.parquet(path)
        )
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    mismatched = [
        column
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if mismatched and not name:
        # Ignore type mismatches in partition columns, whose types are only inferred from directory names.
        file_types = _column_types(spark.read.parquet(path, recursiveFileLookup=True))
        mismatched = [
            column
            for column in mismatched
            if column in file_types or column not in actual_types
        ]
    if mismatched:
        raise SchemaMismatchError(
            "; ".join(
                f"{table}.{column} is {actual_types.get(column, 'missing')}, declared {expected_types[column]}"
                for column in mismatched
            )
        )


def _column_types(df: DataFrame) -> dict[str, str]:
    return {column.lower(): dtype for column, dtype in df.dtypes}
