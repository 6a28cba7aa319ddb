"""Test that streams and incremental loads match a full batch recomputation, regardless of how rows arrive."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from offerloom.jobs import JOB_GROUPS
from offerloom.plans.operations.loads import (
    EVENT_TYPES,
    QUARANTINE_TABLE,
    contact_history_upsert,
    get_feed_tables,
    load_email_feed,
    monthly_spend_upsert,
)
from offerloom.sources.csv import write_csv
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID, SCHEMAS
from offerloom.sources.tables import AppendedTable, PartitionedTable, stored_table
from offerloom.sources.warehouse import read_table
from offerloom.streaming.email_events import (
    stream_daily_email_counts,
    stream_first_touch,
    stream_send_to_open,
)
from offerloom.streaming.members import (
    stream_campaign_activations,
    stream_offer_progress,
    stream_onboarding_spend,
)
from tests.messy import messy_tables
from tests.support import (
    assert_matches_sql,
    executed_plan,
    make_records,
    stopping_at,
    count_values,
    sorted_tuples,
)

FEEDS = ("card_txn", "email_event", "contact_history")
MEMBER = {
    CUSTOMER_ID: "a",
    "campaign_code": "golden",
    "control_group": "N",
    "threshold": 100,
    "subseg": "top",
}


@pytest.mark.parametrize("job", JOB_GROUPS["Streams"], ids=lambda job: job.__name__)
def test_stream_handles_out_of_order_rows_duplicates_and_failures_around_writes(
    spark, warehouse, target, job
):
    tables = messy_tables()
    source = warehouse.add(
        **{name: rows for name, rows in tables.items() if name not in FEEDS}
    )
    assert job(spark, source, target).isEmpty()
    for offset in (0, 1):
        warehouse.add(**{name: tables[name][offset::3] for name in FEEDS})
    with stopping_at(PartitionedTable, "write"):
        job(spark, source, target, files_per_batch=1)
    with stopping_at(PartitionedTable, "write", call=2, after=True):
        job(spark, source, target, files_per_batch=1)
    warehouse.add(**{name: tables[name][2::3] + tables[name][:300] for name in FEEDS})
    assert_matches_sql(job(spark, source, target), source, job.__name__)


def test_stream_with_trigger_interval_ingests_new_files_while_running(
    spark, warehouse, target
):
    table = stored_table(spark, target, "first_touch")
    event = {CUSTOMER_ID: "a", "campaign_id": 1, "event_type": "open"}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_first_touch, spark, warehouse.path, target, every="200 milliseconds"
        )
        try:
            for event_date in ("2024-01-05", "2024-01-02"):
                warehouse.add(email_event=[{**event, "event_captured_dt": event_date}])
                deadline = time.monotonic() + 120
                while not spark.streams.active:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
                # Wait twice: the first call may return after a directory listing that started before the file arrived.
                for _ in range(2):
                    spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted_tuples(table.read(), "first_dt", "last_dt") == [
        (datetime(2024, 1, 2), datetime(2024, 1, 5))
    ]


def test_late_transaction_moves_qualifying_date_earlier(spark, warehouse, target):
    def ingest_and_get_progress(txn_id, txn_date, amount):
        transaction = {
            ACCOUNT_ID: "a",
            "txn_id": txn_id,
            "trandate": txn_date,
            "crm_amt_net": amount,
            "load_dt": "2024-01-10",
        }
        source = warehouse.add(card_txn=[{**transaction, "crm_tran_type": "SCH"}])
        return sorted_tuples(
            stream_offer_progress(spark, source, target),
            "spend",
            "remaining",
            "qualified_dt",
        )

    warehouse.add(campaign_attribute=[MEMBER])
    assert ingest_and_get_progress(1, "2023-11-10", 60) == [(60, 40, None)]
    assert ingest_and_get_progress(2, "2023-11-20", 60) == [
        (120, 0, date(2023, 11, 20))
    ]
    assert ingest_and_get_progress(3, "2023-11-01", 40) == [
        (160, 0, date(2023, 11, 10))
    ]


def test_campaigns_sharing_a_target_keep_separate_state(spark, warehouse, target):
    purchase = {ACCOUNT_ID: "a", "crm_tran_type": "SCH", "load_dt": "2024-01-10"}
    source = warehouse.add(
        campaign_attribute=[
            MEMBER,
            {**MEMBER, "campaign_code": "travel", "threshold": 500},
        ],
        card_txn=make_records(
            "txn_id trandate crm_amt_net",
            (1, "2023-07-04", 70),
            (2, "2023-11-01", 20),
            **purchase,
        ),
    )
    for campaign, remaining in {"golden": 80, "travel": 430}.items():
        assert sorted_tuples(
            stream_offer_progress(spark, source, target, campaign=campaign), "remaining"
        ) == [(remaining,)]


def test_earlier_activation_leaves_no_zero_count_row(spark, warehouse, target):
    warehouse.add(campaign_attribute=[MEMBER])
    for activation_date, channel in [
        (date(2023, 11, 9), "email"),
        (date(2023, 11, 3), "sms"),
    ]:
        contact = {
            CUSTOMER_ID: "a",
            "marketing_program": "Golden23",
            "channel": channel,
            "first_activated_dt": activation_date,
        }
        counts_df = stream_campaign_activations(
            spark, warehouse.add(contact_history=[contact]), target
        )
        assert sorted_tuples(counts_df) == [(activation_date, channel, "top", 1)]


def test_out_of_order_event_preserves_send_to_open_match_at_window_boundary(
    spark, warehouse, target
):
    for events in (
        [("sent", "2024-01-01 23:30"), ("open", "2024-01-02 00:15")],
        [("open", "2024-01-01 01:00")],
    ):
        warehouse.add(
            email_event=make_records(
                "event_type event_captured_dt", *events, customer_id="a", campaign_id=1
            )
        )
    pairs_df = stream_send_to_open(
        spark, warehouse.path, target, within_hours=1, files_per_batch=1
    )
    assert sorted_tuples(pairs_df, "seconds_to_open") == [(45 * 60,)]


def test_send_to_open_handles_sentinel_dates_in_later_batch(spark, warehouse, target):
    for event_type in ("sent", "open"):
        event = {CUSTOMER_ID: "a", "campaign_id": 1, "event_type": event_type}
        warehouse.add(
            email_event=make_records(
                "event_captured_dt", ["0001-01-01"], ["9999-12-31"], **event
            )
        )
    pairs_df = stream_send_to_open(spark, warehouse.path, target, files_per_batch=1)
    assert sorted_tuples(pairs_df, "seconds_to_open") == [(0,), (0,)]


def test_events_stored_over_a_week_late_are_quarantined(spark, messy, target):
    stream_daily_email_counts(spark, messy, target)
    valid_events = [
        row
        for row in messy_tables()["email_event"]
        if row["campaign_id"] and row["event_captured_dt"]
    ]
    late_events = [
        row
        for row in valid_events
        if row["event_stored_dt"] - row["event_captured_dt"] > timedelta(days=7)
    ]
    columns = SCHEMAS["email_event"].names
    assert late_events and sorted_tuples(
        spark.read.parquet(f"{target}/late_email_events"), *columns
    ) == sorted_tuples(late_events, *columns)


def test_monthly_spend_applies_each_load_exactly_once_across_failures_and_reruns(
    spark, warehouse, target
):
    transactions = messy_tables()["card_txn"]
    cutoff = datetime(2024, 6, 25)
    source = warehouse.add(
        card_txn=[row for row in transactions if row["load_dt"] < cutoff]
    )
    with stopping_at(PartitionedTable, "write", call=2, after=True):
        monthly_spend_upsert(spark, source, target)
    assert_matches_sql(
        monthly_spend_upsert(spark, source, target), source, "monthly_spend_upsert"
    )
    warehouse.add(card_txn=[row for row in transactions if row["load_dt"] >= cutoff])
    for _ in range(2):
        assert_matches_sql(
            monthly_spend_upsert(spark, source, target), source, "monthly_spend_upsert"
        )
    assert stored_table(spark, target, "monthly_spend").notes() == {
        "batch": 1,
        "last_load": [1, 2],
    }


def test_monthly_spend_reads_only_new_files_regardless_of_load_time(
    spark, warehouse, target
):
    def ingest_and_get_counts(*transactions):
        purchase = {
            ACCOUNT_ID: "a",
            "crm_tran_type": "SCH",
            "crm_amt_net": 1,
            "trandate": "2024-06-01",
        }
        source = warehouse.add(
            card_txn=make_records("txn_id load_dt", *transactions, **purchase)
        )
        return sorted_tuples(monthly_spend_upsert(spark, source, target), "txn_cnt")

    assert ingest_and_get_counts((1, "2024-06-10")) == [(1,)]
    assert ingest_and_get_counts(
        (1, "2024-06-10"), (2, "2024-06-10"), (3, "2024-04-01"), (4, "9999-01-01")
    ) == [(4,)]
    # Corrupt an already processed file to verify that it is never read again.
    max(Path(warehouse.path, "card_txn.parquet").iterdir()).write_bytes(b"not Parquet")
    assert ingest_and_get_counts((5, "2024-06-11"), (3, "2024-04-01")) == [(5,)]


def test_monthly_spend_initial_run_stages_only_monthly_aggregates(spark, messy, target):
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        monthly_spend_upsert(spark, messy, target)
    assert (
        sum(not call.args[1].startswith(target) for call in write_spy.call_args_list)
        == 1
    )


def test_monthly_spend_prunes_partitions_for_each_load(spark, messy, target):
    original_merge = PartitionedTable.merge
    scanned_partitions = []

    def merge_spy(table, df, *args, **kwargs):
        scanned_partitions.append(
            re.findall(r"PartitionFilters: [^\]]*load#\d+ = (\d+)", executed_plan(df))
        )
        original_merge(table, df, *args, **kwargs)

    with mock.patch.object(PartitionedTable, "merge", merge_spy):
        monthly_spend_upsert(spark, messy, target)
    assert scanned_partitions == [["0"], ["1"], ["2"]]


def test_monthly_spend_replays_edge_case_transactions_after_failure_following_log_write(
    spark, warehouse, target
):
    transactions = [(1, "a", "2024-03-01", 1, "2024-03-02")] * 2 + [
        (1, "a", "2024-03-01", 2, "2024-06-02"),
        (2, "b", "2024-03-01", 4, None),
        (3, None, "2024-03-01", 8, "2024-03-02"),
        (4, "a", None, 16, "2024-03-02"),
    ]
    columns = f"txn_id {ACCOUNT_ID} trandate crm_amt_net load_dt"
    source = warehouse.add(
        card_txn=make_records(columns, *transactions, crm_tran_type="SCH")
    )
    with stopping_at(PartitionedTable, "write", after=True):
        monthly_spend_upsert(spark, source, target)
    expected = [
        ("a", "202403", 3, 2, 0, datetime(2024, 6, 2)),
        ("b", "202403", 4, 1, 0, None),
    ]
    assert sorted_tuples(monthly_spend_upsert(spark, source, target)) == expected


def test_monthly_spend_commits_first_batch_without_purchases(spark, warehouse, target):
    source = warehouse.add(
        card_txn=[{"txn_id": 1, "crm_tran_type": "FEE", "load_dt": "2024-06-10"}]
    )
    assert monthly_spend_upsert(spark, source, target).isEmpty()
    assert stored_table(spark, target, "monthly_spend").notes() == {
        "batch": 0,
        "last_load": [0, 0],
    }


def test_late_arriving_account_retains_earlier_transactions(spark, warehouse, target):
    def ingest_and_get_results(txn_id, txn_date, amount, **dimension_tables):
        transaction = {
            ACCOUNT_ID: "a",
            "txn_id": txn_id,
            "trandate": txn_date,
            "crm_amt_net": amount,
            "load_dt": txn_date,
        }
        source = warehouse.add(
            card_txn=[{**transaction, "crm_tran_type": "SCH"}], **dimension_tables
        )
        progress = sorted_tuples(
            stream_offer_progress(spark, source, target), "spend", "qualified_dt"
        )
        return progress, sorted_tuples(
            stream_onboarding_spend(spark, source, target), "sch_day", "freq_sch"
        )

    assert ingest_and_get_results(1, "2023-11-10", 90) == ([], [])
    card = {ACCOUNT_ID: "a", "open_dt": "2023-11-10", "crm_product": "SHOP"}
    actual = ingest_and_get_results(
        2, "2023-11-20", 20, campaign_attribute=[MEMBER], account_card=[card]
    )
    assert actual == ([(110, date(2023, 11, 20))], [(0, 2)])


def test_activation_is_counted_for_late_arriving_member(spark, warehouse, target):
    contact = {
        CUSTOMER_ID: "a",
        "marketing_program": "Golden23",
        "channel": "sms",
        "first_activated_dt": "2023-11-03",
    }
    assert stream_campaign_activations(
        spark, warehouse.add(contact_history=[contact]), target
    ).isEmpty()
    counts_df = stream_campaign_activations(
        spark, warehouse.add(campaign_attribute=[MEMBER]), target
    )
    assert sorted_tuples(counts_df) == [(date(2023, 11, 3), "sms", "top", 1)]


def test_contact_history_upsert_is_idempotent_on_replay(spark, messy, target):
    with stopping_at(PartitionedTable, "write", call=2, after=True):
        contact_history_upsert(spark, messy, target)
    assert_matches_sql(
        contact_history_upsert(spark, messy, target), messy, "contact_history_upsert"
    )
    null_key_rows = [
        row
        for row in messy_tables()["contact_history"]
        if None in (row[CUSTOMER_ID], row["campaign_id"])
    ]
    columns = SCHEMAS["contact_history"].names
    assert sorted_tuples(
        stored_table(spark, target, "contacts_set_aside").read()
    ) == sorted_tuples(null_key_rows, *columns)


def test_each_feed_row_is_loaded_or_quarantined_exactly_once(
    spark, messy, target, tmp_path
):
    def get_expected_outcome(event):
        violations = {
            "bad_type": event["event_type"] not in EVENT_TYPES,
            "no_customer": event[CUSTOMER_ID] is None,
            "no_time": event["event_captured_dt"] is None,
            "unknown_campaign": event["campaign_id"] in (None, 99),
        }
        return next(
            (reason for reason, failed in violations.items() if failed), "loaded"
        )

    feed_path = str(tmp_path / "feed")
    write_csv(read_table(spark, messy, "email_event").repartition(3), feed_path)
    with stopping_at(AppendedTable, "adopt", call=10):
        load_email_feed(spark, messy, target, feed=feed_path, files_per_batch=1)
    expected = [
        {**event, "outcome": get_expected_outcome(event)}
        for event in messy_tables()["email_event"]
    ]
    for _ in range(2):
        counts = sorted_tuples(load_email_feed(spark, messy, target, feed=feed_path))
        assert {
            (event_type, outcome): n for event_type, outcome, n in counts
        } == count_values(expected, "event_type", "outcome")
    for name, table in get_feed_tables(spark, target).items():
        expected_rows = [
            row
            for row in expected
            if name
            == (row["event_type"] if row["outcome"] == "loaded" else QUARANTINE_TABLE)
        ]
        assert sorted_tuples(table.read()) == sorted_tuples(
            expected_rows, *table.schema.names
        )
