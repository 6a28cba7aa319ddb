"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import contextlib
import posixpath
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerloom.sources.files import Files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_dirs: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerloom-"))
    return sc.getCheckpointDir()


def _get_application_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_dirs:
        _application_dirs[cache_key] = Files(spark, checkpoint_dir).application_folder(
            checkpoint_dir
        )
    return _application_dirs[cache_key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory. Its contents are deleted when the application exits."""
    return f"{_get_application_dir(spark)}/{uuid.uuid4().hex}"


def output_location(spark: SparkSession, target: str | None) -> str:
    """Return a job's output location: `target`, or a scratch path for a dry run without a target."""
    return str(target) if target else new_scratch_path(spark)


def materialize(frame: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Compute `frame` once and truncate its lineage, optionally reading it back with the compatible schema `read_as`.

    Parquet is used instead of `checkpoint()` because downstream steps benefit from column pruning,
    and the planner has accurate size statistics when it chooses a join strategy.
    """
    return _written(frame, new_scratch_path(frame.sparkSession), read_as)


@contextlib.contextmanager
def materialized(frame: DataFrame, split_by: str | None = None) -> Iterator[DataFrame]:
    """Materialize `frame` for the duration of a `with` block, so that streaming micro-batches leave no files behind.

    `split_by` is a non-null, low-cardinality integer column to partition by, which enables partition pruning.
    """
    app_dir = _get_application_dir(frame.sparkSession)
    with Files(frame.sparkSession, app_dir).staging_folder(app_dir) as staging_dir:
        path = f"{staging_dir}/rows"
        yield (
            _materialize_partitioned(frame, path, split_by)
            if split_by
            else _written(frame, path)
        )


def list_partition_values(frame: DataFrame) -> list[int]:
    """Return the sorted partition values of a `materialized` DataFrame, parsed from its directory names."""
    return sorted(
        {int(posixpath.dirname(file).rpartition("=")[2]) for file in frame.inputFiles()}
    )


def _written(
    frame: DataFrame, path: str, read_as: StructType | None = None
) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(read_as or frame.schema).parquet(path)


def _materialize_partitioned(
    frame: DataFrame, path: str, partition_col: str
) -> DataFrame:
    frame.write.partitionBy(partition_col).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
