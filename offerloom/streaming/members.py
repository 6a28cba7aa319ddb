"""Streaming jobs that track the members of an active campaign or journey.

An account may join a member list after its first postings have arrived, for example when a card is opened
at the point of sale. Aggregates are therefore stored for all accounts and filtered by membership at read time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerloom.campaigns import (
    CAMPAIGN_PERIODS,
    CAMPAIGN_REPORTS,
    GOLDEN_AUDIENCE,
    ONBOARDING_JOURNEY,
    RUN_DATE,
)
from offerloom.functions.dates import epoch_day, cast_to_date, month_number
from offerloom.functions.money import sum_where
from offerloom.functions.rules import alias_columns
from offerloom.operators.engagement import get_report_members
from offerloom.operators.joins import union_by_name
from offerloom.operators.merging import IncrementalAggregate
from offerloom.operators.onboarding import first_transaction_date, get_new_accounts
from offerloom.operators.spend import (
    FINANCED_PURCHASE,
    PURCHASE,
    REPAYMENT,
    PurchaseFilter,
    is_transaction_type,
)
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID, MONEY_TOTAL
from offerloom.sources.scratch import materialized
from offerloom.sources.tables import (
    key_bucket,
    empty_dataframe,
    output_folder,
    partitioned_table,
    stored_table,
)
from offerloom.sources.warehouse import read_table, stream_table
from offerloom.streaming.batches import BATCH_ID_KEY, EventLog, apply_new_batches

POSTING_COLUMNS = ("txn_id", ACCOUNT_ID, "trandate", "crm_amt_net", "load_dt")

DAILY_SPEND = IncrementalAggregate(
    [CUSTOMER_ID, "trandate"], {"spend": F.sum, "txn_cnt": F.sum}
)
FIRST_SPEND = IncrementalAggregate(
    [ACCOUNT_ID, "load_month"],
    {
        "first_sch_dt": F.min,
        "freq_sch": F.sum,
        "amount_sch": F.sum,
        "first_rf_dt": F.min,
        "first_repay_dt": F.min,
    },
)
FIRST_ACTIVATION = IncrementalAggregate([CUSTOMER_ID], {"first": F.min})
ACTIVATIONS = IncrementalAggregate(
    ["activation_dt", "channel", "subseg"], {"customers": F.sum}
)


def compute_offer_progress(
    daily_spend: DataFrame, attributes: DataFrame, campaign: str
) -> DataFrame:
    """Compute each treated member's progress towards their threshold from the stored daily spend per account."""
    thresholds = (
        attributes.filter(
            (F.col("campaign_code") == campaign) & (F.col("control_group") == "N")
        )
        .groupBy(CUSTOMER_ID)
        .agg(F.min("threshold").alias("threshold"))
        .dropna()
    )
    return (
        daily_spend.join(thresholds, CUSTOMER_ID)
        .withColumn(
            "so_far",
            F.sum("spend").over(Window.partitionBy(CUSTOMER_ID).orderBy("trandate")),
        )
        .groupBy(CUSTOMER_ID, "threshold")
        .agg(
            *alias_columns(
                spend=F.sum("spend").cast(MONEY_TOTAL),
                txn_cnt="sum(txn_cnt)",
                remaining=F.expr("greatest(threshold - sum(spend), 0)").cast(
                    MONEY_TOTAL
                ),
                qualified_dt="min(if(so_far >= threshold, trandate, NULL))",
            )
        )
    )


def stream_offer_progress(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    campaign: str = GOLDEN_AUDIENCE.campaign_id,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each treated member's spend against their threshold, and the date on which they qualified.

    Purchases count by transaction date, so a late posting can make the qualification date earlier. The table
    stores daily spend for all accounts; `compute_offer_progress` can query it even while the stream is running.
    """
    table = partitioned_table(
        spark, target, f"{campaign}_offer_progress", epoch_day("trandate")
    )
    postings = stream_table(spark, source, "card_txn", files_per_batch).dropna(
        subset=ACCOUNT_ID
    )
    purchases = (
        PurchaseFilter(CAMPAIGN_PERIODS[campaign]).of(postings).select(*POSTING_COLUMNS)
    )
    event_log = EventLog(table, "load_dt")

    def merge_daily_spend(batch_df: DataFrame, batch_id: int) -> None:
        with event_log.new_rows(batch_df, batch_id) as new_purchases:
            aggregations = alias_columns(spend="sum(crm_amt_net)", txn_cnt="count(*)")
            daily_spend = new_purchases.groupBy(
                F.col(ACCOUNT_ID).alias(CUSTOMER_ID), "trandate"
            ).agg(*aggregations)
            table.merge(daily_spend, DAILY_SPEND, {BATCH_ID_KEY: batch_id})

    stored_spend = apply_new_batches(purchases, table, merge_daily_spend, every)
    return compute_offer_progress(
        stored_spend, read_table(spark, source, "campaign_attribute"), campaign
    )


def compute_onboarding_spend(monthly_metrics: DataFrame, cards: DataFrame) -> DataFrame:
    """Roll up the metrics stored per account and load month into totals for each new account."""
    accounts = get_new_accounts(cards, ONBOARDING_JOURNEY, RUN_DATE).select(
        ACCOUNT_ID, "open_dt"
    )
    return IncrementalAggregate([ACCOUNT_ID, "open_dt"], FIRST_SPEND.figures)(
        monthly_metrics.join(accounts, ACCOUNT_ID)
    ).select(
        ACCOUNT_ID,
        "first_sch_dt",
        F.datediff("first_sch_dt", "open_dt").alias("sch_day"),
        "freq_sch",
        F.col("amount_sch").cast(MONEY_TOTAL),
        "first_rf_dt",
        "first_repay_dt",
    )


def stream_onboarding_spend(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each new account's purchase totals and the dates of its first purchase, financing and repayment.

    The table stores these metrics for all accounts by load month, so a batch rewrites only its own
    month's partition; `compute_onboarding_spend` can query it even while the stream is running.
    """
    table = partitioned_table(spark, target, "onboarding_spend", F.col("load_month"))
    postings = (
        stream_table(spark, source, "card_txn", files_per_batch)
        .filter(
            is_transaction_type(PURCHASE, FINANCED_PURCHASE, REPAYMENT)
            & F.isnotnull(ACCOUNT_ID)
        )
        .select(*POSTING_COLUMNS, "crm_tran_type")
    )
    event_log = EventLog(table, "load_dt")
    aggregations = alias_columns(
        first_sch_dt=first_transaction_date(PURCHASE),
        freq_sch=F.count_if(is_transaction_type(PURCHASE)),
        amount_sch=sum_where(is_transaction_type(PURCHASE)),
        first_rf_dt=first_transaction_date(FINANCED_PURCHASE),
        first_repay_dt=first_transaction_date(REPAYMENT),
    )

    def merge_monthly_metrics(batch_df: DataFrame, batch_id: int) -> None:
        with event_log.new_rows(batch_df, batch_id) as new_postings:
            monthly_metrics = new_postings.groupBy(
                ACCOUNT_ID, month_number("load_dt").alias("load_month")
            ).agg(*aggregations)
            table.merge(monthly_metrics, FIRST_SPEND, {BATCH_ID_KEY: batch_id})

    stored_metrics = apply_new_batches(postings, table, merge_monthly_metrics, every)
    return compute_onboarding_spend(
        stored_metrics, read_table(spark, source, "account_card")
    )


def stream_campaign_activations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    campaign: str = GOLDEN_AUDIENCE.campaign_id,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of treated members by first offer activation date, channel and sub-segment.

    A late-arriving activation can move a customer to an earlier date. Each customer's first activation is
    therefore stored, and a batch retracts its customers' previous activations from the counts and adds the
    updated ones. The counts are fully recomputed only when the membership table's files have changed.
    """
    report = CAMPAIGN_REPORTS[campaign]
    period = CAMPAIGN_PERIODS[campaign]
    target = output_folder(spark, target)
    counts = stored_table(spark, target, f"{campaign}_daily_activations")
    first_activations = partitioned_table(
        spark, target, f"{campaign}_first_activations", key_bucket(CUSTOMER_ID)
    )
    activations = (
        stream_table(spark, source, "contact_history", files_per_batch)
        .filter(
            (F.col("marketing_program") == report.program.name)
            & period.has_time("first_activated_dt")
        )
        .select(CUSTOMER_ID, F.struct("first_activated_dt", "channel").alias("first"))
    )
    empty_df = empty_dataframe(spark, activations.schema)

    def update_counts(removed: DataFrame, added: DataFrame, batch_id: int) -> None:
        attributes = read_table(spark, source, "campaign_attribute")
        file_list_hash = hashlib.sha256(
            "\n".join(sorted(attributes.inputFiles())).encode()
        ).hexdigest()
        if counts.notes() == (
            metadata := {BATCH_ID_KEY: batch_id, "members": file_list_hash}
        ):
            return
        in_sync = counts.notes() == {
            **metadata,
            BATCH_ID_KEY: first_activations.notes().get(BATCH_ID_KEY),
        }
        uncounted = (
            first_activations.read()
            if first_activations.exists() and not in_sync
            else empty_df
        )
        changes = (
            union_by_name([uncounted, added])
            .selectExpr("*", "1 AS customers")
            .union(removed.selectExpr("*", "-1"))
        )
        treated = (
            get_report_members(attributes, report)
            .filter("control_group = 'N'")
            .select(CUSTOMER_ID, "subseg")
            .distinct()
        )
        activation_date = cast_to_date("first.first_activated_dt").alias(
            "activation_dt"
        )
        deltas = changes.join(treated, CUSTOMER_ID).select(
            activation_date, "first.channel", "subseg", "customers"
        )
        counts.replace(
            ACTIVATIONS(deltas.union(counts.read()) if in_sync else deltas).filter(
                "customers > 0"
            ),
            metadata,
        )

    def merge_activations(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(FIRST_ACTIVATION(batch_df)) as incoming:
            existing = (
                first_activations.near(incoming).join(
                    incoming, CUSTOMER_ID, "left_semi"
                )
                if first_activations.exists()
                else empty_df
            )
            update_counts(
                existing, FIRST_ACTIVATION(existing.union(incoming)), batch_id
            )
            first_activations.merge(
                incoming, FIRST_ACTIVATION, {BATCH_ID_KEY: batch_id}
            )

    apply_new_batches(activations, first_activations, merge_activations, every)
    update_counts(empty_df, empty_df, first_activations.notes()[BATCH_ID_KEY])
    return counts.read()
