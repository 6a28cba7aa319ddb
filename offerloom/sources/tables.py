"""Output tables with crash-safe writes. Each is a plain Parquet directory that any tool can read.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode is not idempotent
across restarts. Here each write is first fully staged in the table's work directory, `_work/<table>` next to
it. A single rename marks the write as pending, and it is then moved into place; after a crash, the next writer
completes the commit. Previously visible files are never deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import contextlib
import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerloom.operators.joins import skew_join
from offerloom.sources.files import Files
from offerloom.sources.scratch import materialized, output_location
from offerloom.sources.warehouse import qualified_table_name

KEY_BUCKETS = 32
# The partition column, and the state file holding a table's schema and metadata, which Parquet readers ignore.
PART, STATE = "part", "_table.json"
# Write modes.
REPLACE_TABLE = "replace table"
REPLACE_PARTITIONS = "replace partitions"
ADD_FILES = "add files"

Check = Callable[[DataFrame], None]
TableMetadata = Mapping[str, Any]


class StoredTable:
    """A Parquet table that is fully overwritten on each write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.work = posixpath.join(
            posixpath.dirname(self.path), "_work", posixpath.basename(self.path)
        )
        self._pending = f"{self.work}/pending"
        self._files = Files(spark, self.path)

    def exists(self) -> bool:
        return bool(self._state())

    def notes(self) -> TableMetadata:
        """Return the metadata committed together with the latest write's data."""
        return self._state().get("notes", {})

    def read(self) -> DataFrame:
        has_pending_overwrite = (
            self._state_in(f"{self._pending}/rows").get("change") == REPLACE_TABLE
        )
        return self._rows_in(
            [f"{self._pending}/rows" if has_pending_overwrite else self.path]
        )

    def replace(
        self,
        rows: DataFrame,
        notes: TableMetadata | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the stored result.

        `check` validates the staged rows before they become visible. If it raises, the table is left unchanged.
        """
        with self._changing(REPLACE_TABLE, rows.schema, notes) as staged_path:
            rows.write.parquet(staged_path)
            if check:
                check(self.spark.read.schema(rows.schema).parquet(staged_path))
        return self.read()

    def obsolete_folders(self) -> list[str]:
        """List the directories that hold superseded files, for a retention job."""
        commits = self._files.names(f"{self.work}/superseded")
        return list(
            filter(
                self._files.exists,
                (f"{self.work}/superseded/{commit}/replaced" for commit in commits),
            )
        )

    def _state_in(self, directory: str) -> dict[str, Any]:
        state_path = f"{directory}/{STATE}"
        return (
            json.loads(self._files.read_text(state_path))
            if self._files.exists(state_path)
            else {}
        )

    def _state(self) -> dict[str, Any]:
        return self._state_in(f"{self._pending}/rows") or self._state_in(self.path)

    def _rows_in(self, paths: Sequence[str]) -> DataFrame:
        if not (state := self._state()):
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(state["schema"])
        return (
            self.spark.read.schema(schema).parquet(*paths).to(schema)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    @contextlib.contextmanager
    def _changing(
        self, change: str, schema: StructType, notes: TableMetadata | None
    ) -> Iterator[str]:
        """Yield a staging path to write to, then commit the write unless the block raises."""
        with self._files.staging_folder(self.work) as staging_dir:
            yield f"{staging_dir}/rows"
            state = {
                "change": change,
                "notes": dict(notes or {}),
                "schema": schema.toNullable().jsonValue(),
            }
            self._files.write_text(f"{staging_dir}/rows/{STATE}", json.dumps(state))
            self._apply_pending()
            self._files.rename(staging_dir, self._pending)
        self._apply_pending()

    def _apply_pending(self) -> None:
        """Complete any pending commit. This is idempotent, so it can be rerun after an interruption at any point."""
        fs = self._files
        src_dir = f"{self._pending}/rows"
        backup_dir = f"{self._pending}/replaced"
        mode = self._state_in(src_dir).get("change")
        if mode == REPLACE_TABLE or (mode and not fs.exists(self.path)):
            fs.swap(src_dir, self.path, backup_dir)
        elif mode:
            for name in (
                name for name in fs.names(src_dir) if name.startswith(f"{PART}=")
            ):
                rel_paths = (
                    [f"{name}/{file}" for file in fs.names(f"{src_dir}/{name}")]
                    if mode == ADD_FILES
                    else [name]
                )
                for rel_path in rel_paths:
                    fs.swap(
                        f"{src_dir}/{rel_path}",
                        f"{self.path}/{rel_path}",
                        f"{backup_dir}/{rel_path}",
                    )
            fs.swap(
                f"{src_dir}/{STATE}", f"{self.path}/{STATE}", f"{backup_dir}/{STATE}"
            )
        if fs.exists(self._pending):
            fs.rename(self._pending, f"{self.work}/superseded/{uuid.uuid4().hex}")


class PartitionedTable(StoredTable):
    """A partitioned table whose updates read and write only the affected partitions.

    `partition_expr` must be an integer expression that depends only on the row's key and has a bounded
    range, such as a month or a `key_bucket`. Only the table's writer may open it with this class.
    """

    def __init__(self, spark: SparkSession, path: str, partition_expr: Column):
        super().__init__(spark, path)
        self._part = F.zeroifnull(partition_expr.cast("int"))
        self._apply_pending()

    def partitions(self, values: Iterable[int]) -> DataFrame:
        """Read the given partitions without listing any other directory."""
        return self._rows_in(
            [
                path
                for value in values
                if self._files.exists(path := f"{self.path}/{PART}={value}")
            ]
        )

    def near(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions that `rows` map to."""
        return self.partitions(
            value for (value,) in rows.select(self._part).distinct().collect()
        )

    def write(
        self,
        rows: DataFrame,
        notes: TableMetadata | None = None,
        change: str = REPLACE_PARTITIONS,
    ) -> None:
        """Overwrite the partitions that `rows` map to, or append to them with `ADD_FILES`."""
        with self._changing(change, rows.schema, notes) as staged_path:
            # Unlike repartition, the rebalance hint splits a large partition across multiple tasks.
            rows.withColumn(PART, self._part).hint("rebalance", PART).write.partitionBy(
                PART
            ).parquet(staged_path)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        notes: TableMetadata | None = None,
        *,
        is_materialized: bool = False,
    ) -> None:
        """Merge in `rows`, which must be unique by key. `combine` reduces existing and new rows to one row per key.

        `rows` is read twice, so it is materialized first unless `is_materialized` is set.
        """
        self._update(
            rows,
            lambda existing, updates: combine(existing.unionByName(updates)).to(
                updates.schema
            ),
            notes,
            is_materialized,
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], notes: TableMetadata | None = None
    ) -> None:
        """Insert `rows`, replacing existing rows that match on `keys`."""

        def apply_upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return skew_join(
                existing, updates.select(*keys), keys, "left_anti", match_nulls=True
            ).unionByName(updates)

        self._update(rows, apply_upsert, notes)

    def _update(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: TableMetadata | None,
        is_materialized: bool = False,
    ) -> None:
        if not self.exists():
            self.write(rows, notes)
            return
        with (
            contextlib.nullcontext(rows) if is_materialized else materialized(rows)
        ) as updates:
            self.write(merge_fn(self.near(updates), updates), notes)


def key_bucket(column: str) -> Column:
    """Return a hash bucket expression for partitioning a table whose key has no date."""
    return F.pmod(F.xxhash64(column), F.lit(KEY_BUCKETS))


class AppendedTable:
    """A plain Parquet table partitioned by `load`, with idempotent appends keyed by load ID."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._files = Files(spark, self.path)

    def append(self, rows: DataFrame, load_id: int) -> DataFrame:
        """Append `rows` unless the partition for `load_id` already exists, and return that partition's stored rows."""
        if not self._files.exists(self._partition(load_id)):
            with self._files.staging_folder(self.path) as staging_dir:
                rows.write.parquet(f"{staging_dir}/rows")
                self.adopt(f"{staging_dir}/rows", load_id)
        return self.spark.read.schema(self.schema).parquet(self._partition(load_id))

    def adopt(self, src_dir: str, load_id: int) -> None:
        """Move a Parquet directory into the table as the partition for `load_id`, unless that already exists."""
        if not self._files.exists(self._partition(load_id)):
            self._files.rename(src_dir, self._partition(load_id))

    def read(self) -> DataFrame:
        if not self._files.exists(self.path):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def _partition(self, load_id: int) -> str:
        return f"{self.path}/load={load_id}"


class CatalogTable:
    """A table in Spark's catalog. Whether an overwrite is atomic depends on the catalog."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame, check: Check | None = None) -> DataFrame:
        if check:
            with materialized(rows) as staged_rows:
                check(staged_rows)
                return self.replace(staged_rows)
        rows.write.mode("overwrite").saveAsTable(self.name)
        return self.read()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def output_folder(spark: SparkSession, target: str | None) -> str:
    """Return the `output_location` for a job that cannot write to a catalog: an upsert, a stream or an extract."""
    if target and qualified_table_name(target, ""):
        raise ValueError(f"this job needs a folder as its target, not {target}")
    return output_location(spark, target)


def stored_table(spark: SparkSession, target: str | None, name: str) -> StoredTable:
    """Open the table `name` in the directory `target`."""
    return StoredTable(spark, f"{output_folder(spark, target)}/{name}")


def partitioned_table(
    spark: SparkSession, target: str | None, name: str, partition_expr: Column
) -> PartitionedTable:
    """Open the partitioned table `name` in the directory `target`. For use by the table's writer only."""
    return PartitionedTable(
        spark, f"{output_folder(spark, target)}/{name}", partition_expr
    )


def output_table(
    spark: SparkSession, target: str | None, name: str
) -> StoredTable | CatalogTable:
    """Open the table `name` in `target`, which is a directory or `catalog:<database>`."""
    qualified_name = qualified_table_name(target, name) if target else None
    return (
        CatalogTable(spark, qualified_name)
        if qualified_name
        else stored_table(spark, target, name)
    )
