"""Test helpers for building small warehouses from Python records and comparing results."""

from __future__ import annotations

import contextlib
import io
import itertools
import json
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from offerloom.session import configured
from offerloom.sources.schemas import DATE, MONEY, SCHEMAS, TIMESTAMP
from offerloom.sources.tables import output_table
from offerloom.statements import load_statement

Record = Mapping[str, Any]

_STRING_PARSERS = {
    DATE: date.fromisoformat,
    TIMESTAMP: datetime.fromisoformat,
    MONEY: Decimal,
}


class Warehouse:
    """A directory of all source tables, initially empty. Each append writes a Parquet file with a later mtime."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._arrivals = itertools.count(1)
        for table in SCHEMAS:
            (folder / f"{table}.parquet").mkdir(parents=True)

    def add(self, **tables: Sequence[Record]) -> str:
        """Append rows and return the path. Missing columns are null; dates, timestamps and amounts may be strings."""
        for table, records in tables.items():
            file_number = next(self._arrivals)
            staging_path = Path(self.path, "draft")
            typed_records = [_cast_record(table, record) for record in records]
            pq.write_table(
                pa.Table.from_pylist(typed_records, to_arrow_schema(SCHEMAS[table])),
                staging_path,
            )
            os.utime(staging_path, (file_number, file_number))
            staging_path.rename(
                f"{self.path}/{table}.parquet/{file_number:05d}.parquet"
            )
        return self.path


def _cast_record(table: str, record: Record) -> dict[str, Any]:
    def cast_value(column: str, value: Any) -> Any:
        parser = _STRING_PARSERS.get(SCHEMAS[table][column].dataType)
        return parser(str(value)) if parser and value is not None else value

    return {column: cast_value(column, value) for column, value in record.items()}


def make_records(
    columns: str, *rows: Sequence[Any], **defaults: Any
) -> list[dict[str, Any]]:
    """Build records from space-separated `columns` and value tuples, adding `defaults` to each record."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def query_duckdb(source: str, query: str) -> pa.Table:
    """Run a DuckDB query against the warehouse and return an Arrow table."""
    with duckdb.connect() as connection:
        for table, schema in SCHEMAS.items():
            if table in query:
                connection.register(
                    table,
                    pq.read_table(
                        f"{source}/{table}.parquet", schema=to_arrow_schema(schema)
                    ),
                )
        return pa.table(connection.sql(query))


def run_reference_sql(source: str, statement_name: str) -> list[dict[str, Any]]:
    """Run the named SQL statement in DuckDB and return its rows."""
    return query_duckdb(source, load_statement(statement_name)).to_pylist()


def sorted_tuples(
    rows: DataFrame | pa.Table | Iterable[Record], *columns: str
) -> list[tuple]:
    """Return the rows as tuples sorted deterministically by value, optionally selecting only `columns`."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return sorted(
        (tuple(row[column] for column in columns or row) for row in rows),
        key=_row_sort_key,
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return (
        non_float_key,
        [f"{value:.6e}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def count_values(rows: DataFrame | Iterable[Record], *columns: str) -> Counter:
    """Count the occurrences of each value in one column, or of each value tuple in multiple columns."""
    return Counter(
        row[0] if len(columns) == 1 else row for row in sorted_tuples(rows, *columns)
    )


def collect_as_map(rows: DataFrame, key: str, *columns: str) -> dict[Any, Any]:
    """Map each key to a column value, or to a tuple for multiple columns. Assert that the key is unique."""
    collected_rows = sorted_tuples(rows, key, *columns)
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected_rows
    }
    assert len(values_by_key) == len(collected_rows), f"{key} is not unique"
    return values_by_key


def _values_equal(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and normalised types, since DuckDB uses different widths and sums integers as decimals."""
    integer_mask = [
        pa.types.is_integer(dtype) or (pa.types.is_decimal(dtype) and not dtype.scale)
        for dtype in table.schema.types
    ]
    type_names = [
        re.sub(r"large_|[0-9(\[].*", "", str(dtype)) for dtype in table.schema.types
    ]
    return [
        (column, "int" if is_integer else type_name)
        for column, is_integer, type_name in zip(
            table.schema.names, integer_mask, type_names
        )
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, normalised types and rows match, including duplicates. Floats use a 1e-9 tolerance."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    actual_rows = sorted_tuples(actual)
    expected_rows = sorted_tuples(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, source: str, statement_name: str) -> None:
    assert_same_rows(actual, query_duckdb(source, load_statement(statement_name)))


class SimulatedFailure(Exception):
    """Raised to simulate a job being killed."""


@contextlib.contextmanager
def stopping_at(
    owner: Any, method: str, call: int = 1, *, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or `after`) the nth call to a method and expect the block to raise it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedFailure("stopped on purpose")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def read_findings(
    spark: SparkSession, target: str, table: str, check: str
) -> dict[tuple, int]:
    """Return the counts a job reported for one check, keyed by subject."""
    rows = output_table(spark, target, f"{table}_findings").read().collect()
    return {
        tuple(json.loads(row.subject).values()): row.n
        for row in rows
        if row.check == check
    }


def executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    with configured(rows.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        rows.collect()
        with contextlib.redirect_stdout(io.StringIO()) as stdout:
            rows.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]
