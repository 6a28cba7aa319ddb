"""Streaming jobs over the email platform's events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerloom.functions.dates import (
    epoch_day,
    cast_to_date,
    month_number,
    seconds_between,
)
from offerloom.functions.rules import alias_columns
from offerloom.functions.text import is_valid_recipient_id
from offerloom.operators.asof import with_next_event_time
from offerloom.operators.joins import skew_join
from offerloom.operators.merging import IncrementalAggregate
from offerloom.operators.summaries import frequencies
from offerloom.sources.schemas import CUSTOMER_ID
from offerloom.sources.tables import (
    AppendedTable,
    key_bucket,
    output_folder,
    partitioned_table,
)
from offerloom.sources.warehouse import stream_table
from offerloom.streaming.batches import BATCH_ID_KEY, EventLog, apply_new_batches

CAPTURE_TIME_COLUMN = "event_captured_dt"
RECIPIENT_KEY = [CUSTOMER_ID, "campaign_id"]

TOUCHES = IncrementalAggregate(
    [*RECIPIENT_KEY, "event_type"], {"first_dt": F.min, "last_dt": F.max}
)
DAILY_COUNTS = IncrementalAggregate(
    ["event_dt", "campaign_id", "event_type"], {"n": F.sum}
)


def stream_first_touch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the first and last event timestamps per customer, campaign and event type."""
    table = partitioned_table(spark, target, "first_touch", key_bucket("campaign_id"))
    touches = (
        stream_table(spark, source, "email_event", files_per_batch)
        .dropna(subset=["campaign_id", CAPTURE_TIME_COLUMN])
        .filter(is_valid_recipient_id())
        .select(
            *TOUCHES.key,
            *alias_columns(first_dt=CAPTURE_TIME_COLUMN, last_dt=CAPTURE_TIME_COLUMN),
        )
    )

    def merge_touches(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(TOUCHES(batch_df), TOUCHES, {BATCH_ID_KEY: batch_id})

    return apply_new_batches(touches, table, merge_touches, every)


def stream_daily_email_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    late_after_hours: int = 168,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily counts of deduplicated events per campaign and event type.

    Events stored more than `late_after_hours` after they occurred would change counts that were already
    reported, so they are written to the `late_email_events` table instead.
    """
    target = output_folder(spark, target)
    table = partitioned_table(
        spark, target, "daily_email_counts", month_number("event_dt")
    )
    events = stream_table(spark, source, "email_event", files_per_batch).dropna(
        subset=["campaign_id", CAPTURE_TIME_COLUMN]
    )
    dedup_key = [*RECIPIENT_KEY, "event_type", CAPTURE_TIME_COLUMN, "offer_name"]
    event_log = EventLog(table, CAPTURE_TIME_COLUMN)
    late_events = AppendedTable(spark, f"{target}/late_email_events", events.schema)
    is_late = F.col("event_stored_dt") > F.col(CAPTURE_TIME_COLUMN) + timedelta(
        hours=late_after_hours
    )

    def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
        late_events.append(batch_df.filter(is_late), batch_id)
        with event_log.new_rows(
            batch_df.filter(~is_late).select(*dedup_key), batch_id
        ) as new_events:
            counts = frequencies(
                new_events.withColumn("event_dt", cast_to_date(CAPTURE_TIME_COLUMN)),
                *DAILY_COUNTS.key,
            )
            table.merge(counts, DAILY_COUNTS, {BATCH_ID_KEY: batch_id})

    return apply_new_batches(events, table, merge_counts, every)


def stream_send_to_open(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    within_hours: int = 72,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each send to its first open within `within_hours`. Unmatched sends are due a reminder.

    An open may arrive before its send or long after it, so for every recipient in a batch, the sends
    close in time to the batch's events are matched again.
    """
    table = partitioned_table(
        spark, target, "send_to_open", F.floor(epoch_day("sent_dt") / 7)
    )
    events = (
        stream_table(spark, source, "email_event", files_per_batch)
        .filter("event_type IN ('sent', 'open')")
        .select(*RECIPIENT_KEY, "event_type", CAPTURE_TIME_COLUMN)
        .dropna()
    )
    event_log = EventLog(table, CAPTURE_TIME_COLUMN)
    tolerance = timedelta(hours=within_hours)

    def match_sends_to_opens(new_events: DataFrame, is_first_batch: bool) -> DataFrame:
        def get_candidate_events(
            event_type: str, margin: timedelta, time_alias: str
        ) -> DataFrame:
            df = new_events
            if not is_first_batch:
                df = skew_join(
                    event_log.around(new_events, margin),
                    new_events.select(*RECIPIENT_KEY).distinct(),
                    RECIPIENT_KEY,
                    "left_semi",
                )
            return df.filter(F.col("event_type") == event_type).select(
                *RECIPIENT_KEY, F.col(CAPTURE_TIME_COLUMN).alias(time_alias)
            )

        sends = get_candidate_events("sent", tolerance, "sent_dt")
        # The log is read in whole days, so these sends can fall up to a day outside the margin.
        opens = get_candidate_events(
            "open", 2 * tolerance + timedelta(days=1), "opened_dt"
        )
        pairs = with_next_event_time(
            sends, "sent_dt", opens, "opened_dt", RECIPIENT_KEY, tolerance
        )
        return pairs.withColumn(
            "seconds_to_open", seconds_between(F.col("sent_dt"), F.col("opened_dt"))
        )

    def upsert_matches(batch_df: DataFrame, batch_id: int) -> None:
        with event_log.new_rows(batch_df, batch_id) as new_events:
            table.upsert(
                match_sends_to_opens(new_events, batch_id <= 0),
                [*RECIPIENT_KEY, "sent_dt"],
                {BATCH_ID_KEY: batch_id},
            )

    return apply_new_batches(events, table, upsert_matches, every)


def _aggregate_earliest_strikes(df: DataFrame, bounces: int) -> DataFrame:
    """Merge each customer's `strikes` arrays, keeping the earliest `bounces` distinct timestamps per event type."""
    row_number = F.row_number().over(
        Window.partitionBy(CUSTOMER_ID, "strike.kind").orderBy("strike.time")
    )
    return (
        df.select(CUSTOMER_ID, F.explode("strikes").alias("strike"))
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= bounces)
        .groupBy(CUSTOMER_ID)
        .agg(F.sort_array(F.collect_list("strike")).alias("strikes"))
    )


def stream_suppression_list(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    bounces: int = 2,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Suppress customers from their first opt-out or once they reach `bounces` bounces, whichever is earlier."""
    target = output_folder(spark, target)
    table = partitioned_table(
        spark, target, "suppression_list", key_bucket(CUSTOMER_ID)
    )
    strikes_table = partitioned_table(
        spark, target, "suppression_strikes", key_bucket(CUSTOMER_ID)
    )
    events = (
        stream_table(spark, source, "email_event", files_per_batch)
        .filter("event_type IN ('opt_out', 'bounce')")
        .dropna(subset=[CUSTOMER_ID, CAPTURE_TIME_COLUMN])
        .select(
            CUSTOMER_ID,
            F.array(
                F.struct(*alias_columns(kind="event_type", time=CAPTURE_TIME_COLUMN))
            ).alias("strikes"),
        )
    )
    opt_out_time = F.expr(
        "try_element_at(filter(strikes, strike -> strike.kind = 'opt_out'), 1).time"
    )
    bounce_limit_time = F.expr(
        f"try_element_at(filter(strikes, strike -> strike.kind = 'bounce'), {bounces}).time"
    )
    suppression_time = F.least(opt_out_time, bounce_limit_time)

    def aggregate_strikes(df: DataFrame) -> DataFrame:
        return _aggregate_earliest_strikes(df, bounces)

    def upsert_suppressions(batch_df: DataFrame, batch_id: int) -> None:
        strikes_table.merge(aggregate_strikes(batch_df), aggregate_strikes)
        affected_customers = strikes_table.near(batch_df).join(
            batch_df.select(CUSTOMER_ID).distinct(), CUSTOMER_ID
        )
        reason = F.when(suppression_time == opt_out_time, "opt_out").otherwise("bounce")
        suppressions = affected_customers.select(
            CUSTOMER_ID, *alias_columns(suppressed_dt=suppression_time, reason=reason)
        ).dropna()
        table.upsert(suppressions, [CUSTOMER_ID], {BATCH_ID_KEY: batch_id})

    return apply_new_batches(events, table, upsert_suppressions, every)
