"""Read and write CSV files with lossless round trips.

Files are UTF-8 with a header. Quotes are escaped by doubling, null is an empty field and an empty string is `""`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerloom.sources.warehouse import file_stream_reader

# Multiline CSV is not splittable: each file is read by a single task, so limit the file size.
ROWS_PER_FILE = 2_000_000

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": True,
    # Defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    # Validate the header against the schema, and fail on a malformed row instead of filling it with nulls.
    "enforceSchema": False,
    "mode": "FAILFAST",
    # Spark also reads `""` as null unless the null marker is another string, so use a sentinel that never occurs.
    "nullValue": uuid.uuid4().hex,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory of CSV files, each with a header."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a stream that reads each CSV file in the directory once, oldest first."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .options(**CSV_READ_OPTIONS)
        .csv(path)
    )
