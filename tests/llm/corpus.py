"""Small synthetic corpora and helpers shared by the operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cödé 😀 \x00\x1c\x85 ÉA b",
    "x" * 50_000,
]

# Column names that the operators use internally, plus two that are awkward to select (dotted and mixed-case).
CONFLICTING_COLUMNS = (
    "row key node root size rank block slot offset length start words counts ticket weight score document identity "
    "fingerprint learn canonical listed page vector shard _slice a.b Piece"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from `rows`, adding a dummy column for each `CONFLICTING_COLUMNS` name not already present."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types.items())
    )
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name.lower() not in column_types
    ]
    return spark.createDataFrame(table).repartition(2).select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of `doc_id`, `text` and an optional `source`."""
    return make_dataframe(
        spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )


def read_sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def uses_python_udf(plan: str) -> bool:
    return bool(re.search("Python|Pandas|Arrow", plan))
