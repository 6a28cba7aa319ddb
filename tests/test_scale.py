"""Tests for scalability on a cluster: scan pruning, skew handling and task retries."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from offerloom.campaigns import ONBOARDING_JOURNEY, ONBOARDING_ACTIONS
from offerloom.operators.copies import DUPLICATES_PER_SLICE, number_duplicates
from offerloom.operators.engagement import get_first_touches
from offerloom.operators.joins import (
    broadcast_if_small,
    skew_join,
    left_join_skewed_right,
)
from offerloom.operators.sampling import with_control_group
from offerloom.plans.engagement.reports import engagement_long
from offerloom.plans.measurement.accounting import click_purchase_attribution
from offerloom.plans.measurement.outcomes import member_spend_windows
from offerloom.plans.onboarding.daily import load_milestones, onboarding_accounts
from offerloom.plans.signoff.volumes import audience_contingency
from offerloom.plans.spend.measures import quarterly_international_spend
from offerloom.session import configured
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.tables import StoredTable
from offerloom.sources.warehouse import read_table
from offerloom.streaming.batches import EventLog
from tests.support import (
    assert_matches_sql,
    executed_plan,
    make_records,
    count_values,
    sorted_tuples,
)

# Disable auto-broadcast and scale down the AQE thresholds so kilobytes behave like hundreds of megabytes on a cluster.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def cluster(spark):
    with configured(spark, SMALL_CLUSTER_CONF):
        yield spark


def make_skewed_df(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    range_df = spark.range(0, 60_000, numPartitions=4)
    return range_df.selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "hash(id) AS v"
    )


@pytest.fixture
def busy_account(warehouse):
    """Return a warehouse of 600 accounts, one of which has a third of the purchases."""
    account_ids = [str(i) for i in range(600)]
    dates = [date(2023, 9, 1) + timedelta(days=i) for i in range(101)]
    txn_account_ids = account_ids * 40 + ["0"] * 12_000
    transactions = [
        (i, account_id, dates[i % 101], 1 + i % 997)
        for i, account_id in enumerate(txn_account_ids)
    ]
    clicks = [
        (account_id, i, dates[i]) for account_id in account_ids for i in (10, 14, 50)
    ]
    return warehouse.add(
        card_txn=make_records(
            f"txn_id {ACCOUNT_ID} trandate crm_amt_net",
            *transactions,
            crm_tran_type="SCH",
        ),
        email_event=make_records(
            f"{CUSTOMER_ID} campaign_id event_captured_dt", *clicks, event_type="click"
        ),
        campaign_attribute=[
            {CUSTOMER_ID: account_id, "campaign_code": "golden"}
            for account_id in account_ids[::2]
        ],
    )


def test_quarterly_spend_uses_one_pruned_scan_and_one_shuffle(spark, sample):
    plan = executed_plan(quarterly_international_spend(spark, sample))
    assert (
        plan.count("FileScan") == 1
        and plan.count("Exchange") == 1
        and "Expand" not in plan
    )
    assert (
        "EqualTo(crm_tran_type,SCH)" in plan
        and "GreaterThanOrEqual(trandate,2022-04-01)" in plan
    )
    assert "crm_merchant" not in plan


def test_event_tables_are_scanned_once_for_multiple_metrics(spark, sample):
    results = {
        "email_event": get_first_touches(
            read_table(spark, sample, "email_event"), ONBOARDING_ACTIONS
        ),
        "card_txn": load_milestones(
            spark, sample, onboarding_accounts(spark, sample), ONBOARDING_JOURNEY
        ),
        "contact_history": engagement_long(spark, sample),
        "campaign_attribute": audience_contingency(spark, sample),
    }
    for table, df in results.items():
        assert executed_plan(df).count(f"/{table}.parquet") == 1


def test_skew_join_splits_hot_key_when_plain_join_does_not(cluster):
    skewed_df = make_skewed_df(cluster)
    counts_df = make_skewed_df(cluster).groupBy("key").count()
    assert "skew=true" not in executed_plan(skewed_df.join(counts_df, "key"))
    assert "skew=true" in executed_plan(skew_join(skewed_df, counts_df, ["key"]))


def test_left_join_splits_right_side_hot_key_and_reuses_left_shuffle(cluster):
    accounts_df = cluster.range(1000).selectExpr("nullif(id, 2) AS key")
    plan = executed_plan(
        left_join_skewed_right(accounts_df, make_skewed_df(cluster), ["key"])
    )
    assert "skew=true" in plan and "ReusedExchange" in plan


def test_attribution_splits_skewed_account_without_sorting_purchases(
    cluster, busy_account
):
    attribution_df = click_purchase_attribution(cluster, busy_account)
    plan = executed_plan(attribution_df)
    above_txn_scan = plan.split("/card_txn.parquet")[0]
    assert "ShuffledHashJoin(skew=true)" in above_txn_scan and not re.search(
        r"\b(Sort|Window)\b", above_txn_scan
    )
    assert plan.count("FileScan") == 2 and "Broadcast" not in plan
    assert_matches_sql(attribution_df, busy_account, "click_purchase_attribution")


def test_member_spend_joins_before_aggregating_and_splits_skewed_account(
    cluster, busy_account
):
    spend_df = member_spend_windows(cluster, busy_account)
    plan = executed_plan(spend_df)
    assert re.search(
        r"partial_sum.*ShuffledHashJoin\(skew=true\).*/card_txn.parquet",
        plan,
        re.DOTALL,
    )
    assert plan.count("/card_txn.parquet") == 1 and "Broadcast" not in plan
    assert_matches_sql(spend_df, busy_account, "member_spend_windows")


def test_lookup_table_is_broadcast_only_within_row_limit(cluster):
    def get_join_plan(max_rows):
        return executed_plan(
            cluster.range(100).join(
                broadcast_if_small(cluster.range(10), max_rows), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(
        10
    ) and "Broadcast" not in get_join_plan(9)


def test_sampling_does_not_shuffle_or_sort_stratum_rows(cluster):
    accounts_df = cluster.range(20_000).withColumn("product", F.lit("SHOP"))
    plan = executed_plan(
        with_control_group(accounts_df, 0.1, strata=["product"], identity=["id"])
    )
    assert not re.search(r"\b(Exchange|Sort|Window)\b", plan)


def test_duplicates_of_one_row_are_distributed_across_tasks(cluster):
    df = number_duplicates(
        cluster.range(12 * DUPLICATES_PER_SLICE).selectExpr("'same' AS id")
    )
    assert (
        max(
            count_values(
                df.select(F.spark_partition_id().alias("task")), "task"
            ).values()
        )
        <= 3 * DUPLICATES_PER_SLICE
    )


def test_event_log_pushes_batch_date_filter_down_to_parquet(spark, target):
    events_df = spark.createDataFrame(
        [(datetime(2024, 1, day),) for day in (1, 9, 20)], "at timestamp_ntz"
    )
    event_log = EventLog(StoredTable(spark, target), "at")
    with event_log.new_rows(events_df, 0):
        pruned_df = event_log.around(events_df.filter("day(at) != 9"))
    assert pruned_df.count() == len(pruned_df.inputFiles()) == 2
    assert re.search(r"PushedFilters: .*In\(log_day", executed_plan(pruned_df))


def test_sampling_is_deterministic_across_task_retries(spark, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    def assign_controls(df):
        return with_control_group(df, 0.1, strata=["product"], identity=["id"])

    accounts_df = spark.range(0, 3000, numPartitions=2).selectExpr(
        "id", "id % 3 AS product"
    )
    stored_df = StoredTable(spark, target).replace(
        assign_controls(accounts_df.mapInArrow(fail_first_attempt, accounts_df.schema))
    )
    assert sorted_tuples(stored_df) == sorted_tuples(assign_controls(accounts_df))
