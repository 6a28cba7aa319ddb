"""Incremental loads for email feed files, card transactions and contact history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from offerloom.functions.dates import (
    month_number,
    format_month_number,
    timestamp_literal,
)
from offerloom.functions.money import sum_where
from offerloom.functions.rules import first_match, flag, is_true, alias_columns
from offerloom.operators.engagement import ACTION_TIME_COLUMNS
from offerloom.operators.joins import broadcast_if_small, skew_join, union_by_name
from offerloom.operators.merging import IncrementalAggregate
from offerloom.operators.spend import IS_INTERNATIONAL, PurchaseFilter
from offerloom.operators.summaries import frequencies
from offerloom.sources.csv import stream_csv
from offerloom.sources.files import Files
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID, SCHEMAS, TEXT
from offerloom.sources.scratch import materialized, list_partition_values
from offerloom.sources.tables import (
    AppendedTable,
    key_bucket,
    output_folder,
    partitioned_table,
    stored_table,
)
from offerloom.sources.warehouse import read_table, stream_table
from offerloom.streaming.batches import (
    BATCH_ID_KEY,
    EventLog,
    for_each_batch,
    apply_new_batches,
)

EVENT_TYPES = ("sent", "open", "click", "bounce", "opt_out", "skipped")
QUARANTINE_TABLE = "quarantine"
LOADED_EVENT_SCHEMA = StructType(
    [*SCHEMAS["email_event"], StructField("outcome", TEXT)]
)

MONTHLY_SPEND = IncrementalAggregate(
    [ACCOUNT_ID, "tran_year_mth"],
    {"txn_amt": F.sum, "txn_cnt": F.sum, "intl_amt": F.sum, "last_load_dt": F.max},
)
FIRST_ACTIONS = IncrementalAggregate(
    [CUSTOMER_ID, "campaign_id", "channel"], dict.fromkeys(ACTION_TIME_COLUMNS, F.min)
)
HAS_CONTACT_KEY = "customer_id IS NOT NULL AND campaign_id IS NOT NULL"


def get_feed_tables(spark: SparkSession, target: str) -> dict[str, AppendedTable]:
    """Return the table for each event type and the quarantine table, keyed by name."""
    return {
        name: AppendedTable(spark, f"{target}/email_{name}", LOADED_EVENT_SCHEMA)
        for name in (*EVENT_TYPES, QUARANTINE_TABLE)
    }


def with_outcome(events_df: DataFrame, launches_df: DataFrame) -> DataFrame:
    """Add an `outcome` column with the first validation rule the event fails, or 'loaded' if it is valid."""
    campaigns_df = broadcast_if_small(
        launches_df.select("campaign_id", F.lit(True).alias("launched")).distinct()
    )
    rejection_rules = [
        ("bad_type", ~is_true(F.col("event_type").isin(*EVENT_TYPES))),
        ("no_customer", F.isnull(CUSTOMER_ID)),
        ("no_time", F.isnull("event_captured_dt")),
        ("unknown_campaign", F.isnull("launched")),
    ]
    joined_df = skew_join(events_df, campaigns_df, ["campaign_id"], "left")
    return joined_df.select(
        *events_df.columns, first_match(rejection_rules, "loaded").alias("outcome")
    )


def load_email_feed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feed: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load new CSV files from the `feed` directory into one table per event type, and quarantine invalid rows.

    Each file is loaded exactly once across restarts and reruns. Returns the stored row count
    per event type and outcome.
    """
    target = output_folder(spark, target)
    tables = get_feed_tables(spark, target)
    fs = Files(spark, target)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = with_outcome(batch_df, read_table(spark, source, "launch_state"))
        destination = F.when(
            F.col("outcome") == "loaded", F.col("event_type")
        ).otherwise(QUARANTINE_TABLE)
        with fs.staging_folder(target) as staging_dir:
            validated_df.withColumn("destination", destination).write.partitionBy(
                "destination"
            ).parquet(f"{staging_dir}/rows")
            for name, table in tables.items():
                if fs.exists(
                    partition_path := f"{staging_dir}/rows/destination={name}"
                ):
                    table.adopt(partition_path, batch_id)

    stream_df = stream_csv(spark, feed, SCHEMAS["email_event"], files_per_batch)
    for_each_batch(stream_df, load_batch, f"{target}/email_feed")
    return frequencies(
        union_by_name(table.read() for table in tables.values()),
        "event_type",
        "outcome",
    )


def _aggregate_spend_by_load(
    purchases_df: DataFrame, cuts: Sequence[date | str]
) -> DataFrame:
    """Aggregate monthly spend per account and `load`, the number of cutoffs in `cuts` at or before the load time."""
    load_index = sum(
        (flag(F.col("load_dt") >= timestamp_literal(cutoff)) for cutoff in cuts),
        F.lit(0),
    )
    agg_exprs = alias_columns(
        txn_amt="sum(crm_amt_net)",
        txn_cnt="count(*)",
        intl_amt=sum_where(IS_INTERNATIONAL),
        last_load_dt="max(load_dt)",
    )
    grouped = purchases_df.groupBy(
        load_index.alias("load"),
        ACCOUNT_ID,
        month_number("trandate").alias("tran_year_mth"),
    )
    return grouped.agg(*agg_exprs).withColumn(
        "tran_year_mth", format_month_number("tran_year_mth")
    )


def monthly_spend_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cuts: Sequence[date | str] = ("2024-05-01", "2024-06-01"),
) -> DataFrame:
    """Incrementally upsert monthly spend per account. Late-arriving transactions restate their transaction month.

    Only ledger files added since the last run are read, once each and regardless of load time, and
    redelivered transactions are deduplicated. Each batch is split into loads at the `cuts` (exclusive upper
    bounds) and merged in order. Progress is committed atomically with the rows, so no load is applied twice.
    """
    table = partitioned_table(
        spark, target, "monthly_spend", F.col("tran_year_mth").try_cast("int")
    )
    transactions_df = stream_table(spark, source, "card_txn").dropna(
        subset=[ACCOUNT_ID, "trandate"]
    )
    columns = [
        "txn_id",
        ACCOUNT_ID,
        "trandate",
        "crm_amt_net",
        "crm_intl_flag",
        "load_dt",
    ]
    purchases_df = PurchaseFilter().of(transactions_df).select(*columns)
    event_log = EventLog(table, "load_dt", days_per_partition=30)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with event_log.new_rows(batch_df, batch_id) as new_df, materialized(
            _aggregate_spend_by_load(new_df, cuts), split_by="load"
        ) as monthly_df:
            load_indexes = list_partition_values(monthly_df) or [0]
            for load_index in (
                index
                for index in load_indexes
                if [batch_id, index] > table.notes().get("last_load", [])
            ):
                metadata = {
                    BATCH_ID_KEY: (
                        batch_id if load_index == load_indexes[-1] else batch_id - 1
                    ),
                    "last_load": [batch_id, load_index],
                }
                updates_df = monthly_df.filter(F.col("load") == load_index).drop("load")
                table.merge(updates_df, MONTHLY_SPEND, metadata, is_materialized=True)

    return apply_new_batches(purchases_df, table, upsert_batch)


def contact_history_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cut: date | str = "2023-11-02",
) -> DataFrame:
    """Upsert contact history, merging duplicate and resent contacts into one row per customer, campaign and channel.

    The history is merged in two batches: contacts sent before `cut`, then the rest. Contacts with a null
    customer or campaign ID are quarantined in `contacts_set_aside`. Each action keeps its earliest
    timestamp, so the merge is idempotent.
    """
    target = output_folder(spark, target)
    contacts_df = read_table(spark, source, "contact_history")
    stored_table(spark, target, "contacts_set_aside").replace(
        contacts_df.filter(~F.expr(HAS_CONTACT_KEY))
    )
    table = partitioned_table(spark, target, "contacts", key_bucket("campaign_id"))
    is_before_cutoff = is_true(F.col("sent_dt") < timestamp_literal(cut))
    for batch_df in (
        contacts_df.filter(is_before_cutoff),
        contacts_df.filter(~is_before_cutoff),
    ):
        table.merge(FIRST_ACTIONS(batch_df.filter(HAS_CONTACT_KEY)), FIRST_ACTIONS)
    return table.read()
