"""Idempotent micro-batch processing: a batch replayed after a restart is applied only once."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.dates import epoch_day
from offerloom.operators.joins import skew_join
from offerloom.sources.scratch import materialized
from offerloom.sources.tables import (
    ADD_FILES,
    PartitionedTable,
    StoredTable,
    empty_dataframe,
)

BatchWriter = Callable[[DataFrame, int], None]

# Table metadata key for the last committed batch ID, which is written atomically with the data.
BATCH_ID_KEY = "batch"
# Spark's batch IDs start at 0. This ID marks the empty batch that creates a table before any data arrives.
INITIAL_BATCH_ID = -1


def for_each_batch(
    stream: DataFrame, write_batch: BatchWriter, work_dir: str, every: str | None = None
) -> None:
    """Call `write_batch` with each micro-batch and its ID, resuming from `<work_dir>/checkpoint`.

    Blocks until all available data is processed or, if `every` is set, until the stream is stopped.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.foreachBatch(write_batch).start().awaitTermination()


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    return table.notes().get(BATCH_ID_KEY, INITIAL_BATCH_ID - 1) >= batch_id


def apply_new_batches(
    stream: DataFrame,
    table: StoredTable,
    write_batch: BatchWriter,
    every: str | None = None,
) -> DataFrame:
    """Call `write_batch` for each batch not yet committed to the table, and return the table's contents.

    `write_batch` must write this table last, recording the batch ID in its metadata under `BATCH_ID_KEY`.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            write_batch(batch_df, batch_id)

    for_each_batch(stream, write_if_uncommitted, table.work, every)
    write_if_uncommitted(empty_dataframe(table.spark, stream.schema), INITIAL_BATCH_ID)
    return table.read()


class EventLog:
    """A log of the distinct rows in a table's input stream, used to deduplicate across batches.

    `time` names a non-null column that roughly follows arrival order. The log is partitioned by date ranges
    of that column. Each batch lists only the partitions it can match and pushes a day filter down to Parquet.
    """

    def __init__(self, table: StoredTable, time: str, days_per_partition: int = 7):
        self._time = F.col(time)
        self._days = days_per_partition
        self._table = PartitionedTable(
            table.spark, f"{table.work}/events", F.floor(F.col("log_day") / self._days)
        )

    @contextlib.contextmanager
    def new_rows(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Log and yield the distinct rows not seen in earlier batches. A replayed batch yields the same rows."""
        with contextlib.ExitStack() as stack:
            new_df = batch_df.distinct()
            if batch_id > 0:
                new_df = stack.enter_context(materialized(new_df))
                seen_df = self._logged(new_df, timedelta()).filter(
                    F.col("log_batch") < batch_id
                )
                new_df = skew_join(
                    new_df, seen_df, new_df.columns, "left_anti", match_nulls=True
                )
                new_df = stack.enter_context(materialized(new_df))
            if not is_batch_committed(self._table, batch_id):
                entries = new_df.withColumns(
                    {"log_day": epoch_day(self._time), "log_batch": F.lit(batch_id)}
                )
                self._table.write(entries, {BATCH_ID_KEY: batch_id}, ADD_FILES)
            if batch_id <= 0:
                # The first batch is the whole backlog and the only data in the log, so read it back to avoid a second copy.
                new_df = (
                    self._table.read()
                    .filter(F.col("log_batch") == batch_id)
                    .select(*batch_df.columns)
                )
            yield new_df

    def around(self, df: DataFrame, margin: timedelta = timedelta()) -> DataFrame:
        """Return the logged rows for all days within `margin` of any row in `df`."""
        return self._logged(df, margin).drop("log_day", "log_batch")

    def _logged(self, df: DataFrame, margin: timedelta) -> DataFrame:
        day_range = F.sequence(
            epoch_day(self._time - margin), epoch_day(self._time + margin)
        )
        # Safe to collect: the number of distinct days is small regardless of the row count.
        days = [day for (day,) in df.select(F.explode(day_range)).distinct().collect()]
        day_filter = f"log_day IN ({', '.join(map(str, days))})" if days else "false"
        return self._table.partitions({day // self._days for day in days}).filter(
            day_filter
        )
