"""Test the generic DataFrame operators against naive reference implementations."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from offerloom.operators.asof import with_next_event_time
from offerloom.operators.identity import connected_components, with_identity_group
from offerloom.operators.joins import (
    collect_if_small,
    skew_join,
    left_join_skewed_right,
    union_by_name,
)
from offerloom.operators.merging import get_changed_rows
from offerloom.operators.ordering import with_row_number, with_running_total
from offerloom.operators.summaries import (
    RowCountMismatchError,
    contingency_table,
    pivot_contingency_table,
    require_same_row_count,
)
from offerloom.session import configured
from tests.support import assert_same_rows, collect_as_map, sorted_tuples

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(scope="module")
def sides(spark):
    return (
        spark.createDataFrame(
            [("a", 1), ("a", 1), ("b", 2), (None, 3), ("", 4)], "key string, ours int"
        ),
        spark.createDataFrame(
            [("a", 5), ("a", None), (None, 6), ("c", 7)], "key string, theirs int"
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(sides, how):
    left_df, right_df = sides
    assert_same_rows(
        skew_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


def test_left_join_skewed_right_matches_standard_left_join(sides):
    left_df, right_df = sides
    assert_same_rows(
        left_join_skewed_right(left_df, right_df, ["key"]),
        left_df.join(right_df, "key", "left"),
    )


def test_null_safe_join_matches_null_to_null_but_not_to_empty_string(sides):
    assert sorted_tuples(
        skew_join(*sides, ["key"], match_nulls=True).filter("ours > 1")
    ) == [(None, 3, 6)]


def test_union_by_name_fills_missing_columns_with_null(sides):
    assert sorted_tuples(union_by_name(sides).filter("key IN ('b', 'c')")) == [
        ("b", 2, None),
        ("c", None, 7),
    ]


def test_collect_if_small_enforces_row_count_and_size_limits(spark):
    assert len(collect_if_small(spark.range(10), max_rows=10)) == 10
    assert collect_if_small(spark.range(11), max_rows=10) is None
    assert (
        collect_if_small(spark.range(40).selectExpr("repeat('x', 1000000) AS text"))
        is None
    )


def test_row_numbers_are_consecutive_per_group_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), rng.randrange(20), row_id)
        for row_id in range(2000)
    ]
    expected = {}
    for group in ("a", "b", None):
        ordered = sorted(
            (-score, row_id) for row_group, score, row_id in rows if row_group == group
        )
        expected.update(
            (row_id, (position, len(ordered)))
            for position, (_, row_id) in enumerate(ordered, 1)
        )
    df = spark.createDataFrame(rows, "team string, score int, id int")
    with configured(spark, NO_COALESCING):
        numbered_df = with_row_number(
            df, [F.desc("score"), "id"], within=["team"], size_into="size"
        )
        assert collect_as_map(numbered_df, "id", "position", "size") == expected


def test_running_total_accumulates_across_partitions(spark):
    with configured(spark, NO_COALESCING):
        totals = collect_as_map(
            with_running_total(spark.range(500), ["id"], "id"),
            "id",
            "position",
            "running_total",
            "total",
        )
    assert totals == {n: (n + 1, n * (n + 1) // 2, 124750) for n in range(500)}


def test_row_number_orders_strings_by_code_point_with_nulls_last(spark):
    names = ["", "B", "a", "é", "～", "😀", None]
    df = spark.createDataFrame(
        [(1, name) for name in reversed(names)], "kind int, name string"
    )
    numbered_df = with_row_number(df, ["kind", df["name"].asc_nulls_last()], "n")
    assert collect_as_map(numbered_df, "n", "name") == dict(enumerate(names, 1))


def test_asof_join_finds_next_event_within_tolerance(spark):
    rng = random.Random(2)
    tolerance = timedelta(hours=3)

    def generate_events(count):
        start = datetime(2023, 9, 30)
        return [
            (rng.choice("aab"), start + timedelta(minutes=20 * rng.randrange(300)))
            for _ in range(count)
        ]

    sends = generate_events(200)
    opens = generate_events(80)
    expected = [
        (
            key,
            sent_at,
            min(
                (
                    ts
                    for open_key, ts in opens
                    if open_key == key and sent_at <= ts <= sent_at + tolerance
                ),
                default=None,
            ),
        )
        for key, sent_at in sends
    ]
    sends_df = spark.createDataFrame(sends, "key string, sent timestamp_ntz")
    opens_df = spark.createDataFrame(opens, "key string, opened timestamp_ntz")
    assert sorted(
        sorted_tuples(
            with_next_event_time(
                sends_df, "sent", opens_df, "opened", ["key"], tolerance
            )
        )
    ) == sorted(expected)


def partition(labels):
    """Group keys by label and return the groups as a set of frozensets."""
    return {
        frozenset(key for key in labels if labels[key] == label)
        for label in set(labels.values())
    }


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(3)
    chain_edges = itertools.pairwise(range(300))
    hub_edges = [(1000, spoke) for spoke in range(1001, 1200)]
    edges = [
        *chain_edges,
        *hub_edges,
        *[tuple(rng.sample(range(2000, 2200), 2)) for _ in range(130)],
    ]
    expected = {node: node for edge in edges for node in edge}
    for src, dst in edges:
        old_label, new_label = expected[src], expected[dst]
        expected = {
            node: new_label if label == old_label else label
            for node, label in expected.items()
        }
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert partition(collect_as_map(components_df, "node", "root")) == partition(
        expected
    )


def test_identity_resolution_ignores_blank_ids_and_cross_system_collisions(spark):
    rows = [
        ("1", "x", "p"),
        ("2", "y", "p"),
        ("3", "y", None),
        ("4", "p", "x"),
        ("5", "", ""),
        ("6", "", None),
    ]
    accounts_df = spark.createDataFrame(
        [*rows, ("7", None, "q"), ("8", "", "q")], "key string, one string, two string"
    )
    person_by_account = collect_as_map(
        with_identity_group(accounts_df, "key", "one", "two", "person"), "key", "person"
    )
    assert partition(person_by_account) == set(
        map(frozenset, ["123", "4", "5", "6", "78"])
    )


def test_contingency_table_includes_zero_counts_and_excludes_nulls(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("b", "y"), (None, "x"), ("c", None)],
        "f string, g string",
    )
    cells = {(f, g): n for f, g, n in sorted_tuples(contingency_table(df, ["f", "g"]))}
    assert cells == {
        **dict.fromkeys(itertools.product("abc", "xy"), 0),
        ("a", "x"): 2,
        ("b", "y"): 1,
    }
    assert collect_as_map(
        pivot_contingency_table(df, ["f"], "g", "xy"), "f", "g_x", "g_y"
    ) == {"a": (2, 0), "b": (0, 1), "c": (0, 0)}


def test_change_detection_is_null_safe(spark):
    before_df = spark.createDataFrame(
        [(1, "Y"), (2, None), (3, None), (4, "Y")], "id int, flag string"
    )
    after_df = spark.createDataFrame(
        [(1, "Y"), (2, None), (3, "N"), (4, None), (5, None)], "id int, flag string"
    )
    assert collect_as_map(
        get_changed_rows(before_df, after_df, "id"), "id", "change_type"
    ) == {3: "update", 4: "update", 5: "insert"}


def test_row_count_mismatch_raises_error(spark):
    with pytest.raises(RowCountMismatchError, match="took 3 rows and gave 2"):
        require_same_row_count(spark.range(3), spark.range(2), "the split")
