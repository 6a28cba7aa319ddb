"""Tests for warehouse reads and crash-safe output table writes."""

from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from offerloom.operators.merging import IncrementalAggregate
from offerloom.plans.engagement.reports import travel_campaign_report
from offerloom.plans.operations.release import release_checks
from offerloom.sources.files import Files
from offerloom.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialized,
    get_checkpoint_dir,
    list_partition_values,
)
from offerloom.sources.tables import (
    ADD_FILES,
    AppendedTable,
    PartitionedTable,
    StoredTable,
)
from offerloom.sources.warehouse import SchemaMismatchError, read_table, stream_table
from offerloom.streaming.email_events import stream_first_touch
from tests.support import (
    SimulatedFailure,
    assert_matches_sql,
    assert_same_rows,
    collect_as_map,
    stopping_at,
    sorted_tuples,
)

SUMS = IncrementalAggregate(["key"], {"n": F.sum})


@pytest.fixture
def rows(spark):
    return lambda values: spark.createDataFrame(
        list(values.items()), "key string, n bigint"
    )


def test_failed_replace_preserves_existing_table(spark, rows, target):
    table = StoredTable(spark, target)
    table.replace(rows({"old": 1}))
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            spark.range(100).selectExpr(
                "string(id) AS key", "if(id = 99, raise_error('bad row'), id) AS n"
            )
        )
    with stopping_at(Files, "rename"):
        table.replace(rows({"unfinished": 2}))
    assert sorted_tuples(table.read()) == [("old", 1)]
    table.replace(rows({"new": 3}))
    assert sorted_tuples(StoredTable(spark, target).read()) == [("new", 3)]


def test_direct_parquet_read_returns_complete_table_after_any_rename_failure(
    spark, rows, target
):
    table = StoredTable(spark, target)
    for failing_call in range(1, 5):
        table.replace(rows({"old": 1}))
        with stopping_at(Files, "rename", failing_call):
            table.replace(rows({"new": 2}))
        assert sorted_tuples(spark.read.parquet(target)) == [
            ("new", 2) if failing_call == 4 else ("old", 1)
        ]


def test_table_recovers_from_crash_between_renames(spark, rows, target):
    def fail_mid_swap(fs, staging_path, path, backup_path):
        fs.rename(path, backup_path)
        raise SimulatedFailure

    StoredTable(spark, target).replace(rows({"old": 1}))
    with mock.patch.object(Files, "swap", fail_mid_swap), pytest.raises(
        SimulatedFailure
    ):
        StoredTable(spark, target).replace(rows({"new": 2}))
    assert sorted_tuples(StoredTable(spark, target).read()) == [("new", 2)]
    assert sorted_tuples(StoredTable(spark, target).replace(rows({"newer": 3}))) == [
        ("newer", 3)
    ]


def test_successive_merges_read_and_write_only_affected_partitions(spark, rows, target):
    table = PartitionedTable(spark, target, F.length("key"))
    expected = {"a": 0, "bb": 0, "ccc": 0, None: 0}
    table.merge(rows(expected), SUMS)
    for batch_id, key in enumerate(["a", None, "bb"] * 6):
        files_before, batch_df, partition = (
            set(Path(target).glob("*/*.parquet")),
            rows({key: batch_id}),
            f"part={len(key or '')}",
        )
        assert {
            Path(file).parent.name for file in table.near(batch_df).inputFiles()
        } == {partition}
        table.merge(batch_df, SUMS, {"batch": batch_id})
        assert {
            file.parent.name
            for file in files_before ^ set(Path(target).glob("*/*.parquet"))
        } == {partition}
        expected[key] += batch_id
    assert (
        collect_as_map(table.read(), "key", "n")
        == collect_as_map(spark.read.parquet(target), "key", "n")
        == expected
    )
    assert table.notes() == {"batch": 17}


@pytest.mark.parametrize("call", range(1, 7))
@pytest.mark.parametrize("adding", [False, True])
def test_multi_partition_write_applies_exactly_once_after_any_rename_failure(
    spark, rows, target, adding, call
):
    def apply_batch(batch_id, batch):
        table = PartitionedTable(spark, target, F.length("key"))
        if table.notes().get("batch") != batch_id and adding:
            table.write(rows(batch), {"batch": batch_id}, ADD_FILES)
        elif table.notes().get("batch") != batch_id:
            table.merge(rows(batch), SUMS, {"batch": batch_id})
        return table

    apply_batch(0, {"a": 1, "bb": 2})
    with stopping_at(Files, "rename", call):
        apply_batch(1, {"a": 10, "ccc": 30})
    assert collect_as_map(
        SUMS(apply_batch(1, {"a": 10, "ccc": 30}).read()), "key", "n"
    ) == {"a": 11, "bb": 2, "ccc": 30}


def test_append_is_idempotent_after_failure(spark, rows, target):
    table = AppendedTable(spark, target, rows({}).schema)
    assert table.read().isEmpty()
    table.append(rows({"a": 1}), 0)
    with stopping_at(Files, "rename"):
        table.append(rows({"b": 2}), 1)
    assert sorted_tuples(table.read()) == [("a", 1)]
    for _ in range(2):
        table.append(rows({"b": 2}), 1)
    assert sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_release_checks_fail_on_missing_column_or_type_mismatch(spark, warehouse):
    links = pa.table({"account_number": [1], "linking_type": ["LINKED"]})
    pq.write_table(links, f"{warehouse.path}/account_link.parquet/rows.parquet")
    with pytest.raises(
        SchemaMismatchError, match="account_number is bigint.*event_date is missing"
    ):
        release_checks(spark, warehouse.path)


def test_partitioned_table_returns_same_rows_in_batch_and_streaming(
    spark, messy, tmp_path
):
    events_df = read_table(spark, messy, "email_event")
    with_year_df = events_df.withColumn("stored_year", F.year("event_stored_dt"))
    with_year_df.write.partitionBy("stored_year", "event_type").parquet(
        f"{tmp_path}/email_event.parquet"
    )
    assert_matches_sql(
        stream_first_touch(spark, str(tmp_path), files_per_batch=4),
        messy,
        "stream_first_touch",
    )
    assert_same_rows(read_table(spark, str(tmp_path), "email_event"), events_df)


def test_stream_table_raises_on_missing_source_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "email_event")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    with materialized(spark.range(3)) as temp_df:
        files = [Path(file.removeprefix("file://")) for file in temp_df.inputFiles()]
        assert files and all(
            file.exists() and file.is_relative_to(checkpoint_dir) for file in files
        )
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize("values", [[], [3], [-1, 0, 2, 7, 10, 11]])
def test_partitioned_materialization_preserves_rows_and_lists_partition_values(
    spark, values
):
    df = spark.createDataFrame(
        [(value, key) for key in "ab" for value in values], "load int, key string"
    )
    with materialized(df, split_by="load") as result_df:
        assert list_partition_values(result_df) == values and sorted_tuples(
            result_df, *df.columns
        ) == sorted_tuples(df)


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_spark)
