"""Export tables to the mailing platform as dated CSV extracts."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerloom.campaigns import RUN_DATE
from offerloom.session import run_concurrently
from offerloom.sources.csv import read_csv
from offerloom.sources.extracts import extract_path, write_extract
from offerloom.sources.schemas import SCHEMAS
from offerloom.sources.tables import output_folder, output_table
from offerloom.sources.warehouse import read_table


@dataclass(frozen=True)
class ExportRegistration:
    """Maps the source table `origin` to the export destination `<schema>/<table>`."""

    schema: str
    table: str
    origin: str

    def __str__(self) -> str:
        return f"{self.schema}/{self.table}={self.origin}"

    @classmethod
    def of(cls, entry: ExportRegistration | str) -> ExportRegistration:
        """An entry as it is, or from its short form 'schema/table=origin'."""
        if isinstance(entry, cls):
            return entry
        destination, _, origin = entry.partition("=")
        schema, _, table = destination.partition("/")
        if not (schema and table and origin):
            raise ValueError(f"{entry!r} is not of the form schema/table=origin")
        return cls(schema, table, origin)


REGISTERED_EXPORTS = (
    ExportRegistration("campaign", "cards_customer", "account_details"),
    ExportRegistration("campaign", "prediction", "propensity_score"),
)


class UnregisteredTableError(LookupError):
    """Raised when a table is not on the export allowlist."""


class Outbox:
    """The export directory the mailing platform reads from. `read_origin` loads a registered source table by name."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        tables: Sequence[ExportRegistration | str],
        read_origin: Callable[[str], DataFrame],
    ):
        self.spark = spark
        self.folder = output_folder(spark, folder)
        self.tables = {
            entry.table: entry for entry in map(ExportRegistration.of, tables)
        }
        if len(self.tables) < len(tables):
            raise ValueError("a table name is registered twice")
        self._read_origin = read_origin

    def path(self, table: str, run_date: date | str) -> str:
        """Return the extract's path relative to the export directory."""
        if table not in self.tables:
            raise UnregisteredTableError(
                f"{table} is not among the registered tables {sorted(self.tables)}"
            )
        return extract_path(self.tables[table].schema, table, run_date)

    def send(self, table: str, run_date: date | str) -> int:
        """Write or overwrite a table's extract for `run_date` and return its row count."""
        path = self.path(table, run_date)
        return write_extract(
            self._read_origin(self.tables[table].origin), self.folder, path
        )

    def send_all(self, run_date: date | str) -> None:
        run_concurrently(
            self.spark,
            *[functools.partial(self.send, table, run_date) for table in self.tables],
        )

    def read(self, table: str, run_date: date | str) -> DataFrame:
        """Read an extract back as the platform will see it, using the source table's schema."""
        path = self.path(table, run_date)
        return read_csv(
            self.spark,
            f"{self.folder}/{path}",
            self._read_origin(self.tables[table].origin).schema,
        )


def _make_origin_reader(
    spark: SparkSession, source: str, published: str | None
) -> Callable[[str], DataFrame]:
    def read_origin(name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(spark, source, name)
        if not published:
            raise ValueError(
                f"{name} is no warehouse table; say where it was published"
            )
        return output_table(spark, published, name).read()

    return read_origin


def dated_csv_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    tables: Sequence[ExportRegistration | str] = REGISTERED_EXPORTS,
    run_date: date | str = RUN_DATE,
    published: str | None = None,
) -> DataFrame:
    """Export every registered table for `run_date`, then read back and return the first extract.

    Each origin is either a warehouse table or a table that another job wrote to the `published` location.
    """
    outbox = Outbox(
        spark, target, tables, _make_origin_reader(spark, source, published)
    )
    outbox.send_all(run_date)
    return outbox.read(next(iter(outbox.tables)), run_date)


def resend_extract(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    table: str,
    run_date: date | str,
    tables: Sequence[ExportRegistration | str] = REGISTERED_EXPORTS,
    published: str | None = None,
) -> DataFrame:
    """Re-export one table for `run_date` after a correction or an interrupted run. Other extracts are unchanged."""
    outbox = Outbox(
        spark, target, tables, _make_origin_reader(spark, source, published)
    )
    outbox.send(table, run_date)
    return outbox.read(table, run_date)
