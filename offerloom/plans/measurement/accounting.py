"""Campaign reward costs, purchase attribution, and audits of sends that should have been suppressed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerloom.campaigns import GOLDEN_AUDIENCE, REPORTS, TRAVEL
from offerloom.functions.dates import epoch_day, cast_to_date
from offerloom.functions.rules import is_true, alias_columns, translate
from offerloom.functions.text import is_valid_member_id, is_valid_recipient_id
from offerloom.operators.joins import broadcast_if_small, skew_join, union_by_name
from offerloom.operators.spend import PurchaseFilter, deduplicate_transactions
from offerloom.operators.summaries import get_first_per_key
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID, MONEY_TOTAL
from offerloom.sources.warehouse import read_table, read_tables

# Service messages may be sent after an opt-out.
EXEMPT_STRATEGY = "Service"
# Range join bin size: a purchase is only compared with its account's clicks in one bin, however long the history.
BLOCK_DAYS = 365


def reward_cost(spark: SparkSession, source: str) -> DataFrame:
    """Compute the actual and maximum reward cost per spend-and-get campaign, product and tier.

    Customers are deduplicated per campaign, preferring qualified rows and then the highest reward.
    """
    offers = (
        read_table(spark, source, "campaign_attribute")
        .filter(
            F.col("campaign_code").isin(GOLDEN_AUDIENCE.campaign_id, TRAVEL.campaign_id)
            & is_valid_member_id()
        )
        .filter(
            (F.col("control_group") == "N") & F.col("offer").rlike(r"\A[0-9]{1,6}\z")
        )
        .withColumns(
            {
                "amount": F.col("offer").try_cast("bigint"),
                "qualified": is_true("offer_qualified_flag = 'Y'"),
            }
        )
    )
    priority_order = [
        F.desc("qualified"),
        F.desc("amount"),
        F.asc_nulls_last("crm_product"),
        F.asc_nulls_last("subseg"),
    ]
    return (
        get_first_per_key(offers, ["campaign_code", CUSTOMER_ID], priority_order)
        .groupBy("campaign_code", "crm_product", "subseg")
        .agg(
            *alias_columns(
                members="count(*)",
                max_cost="sum(amount)",
                rewarded="count_if(qualified)",
                cost="sum(if(qualified, amount, 0))",
            )
        )
        .withColumn("cost_per_member", F.expr("cost / members"))
    )


def control_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Find control members who were sent the campaign they were held out from, which understates its lift."""
    attributes, contacts = read_tables(
        spark, source, "campaign_attribute", "contact_history"
    )
    member_keys = ["campaign_code", CUSTOMER_ID]
    codes_by_program = {report.program.name: report.campaign_code for report in REPORTS}
    controls = (
        attributes.filter((F.col("control_group") == "Y") & is_valid_member_id())
        .select(*member_keys)
        .distinct()
    )
    sends = contacts.filter(
        F.col("marketing_program").isin(*codes_by_program)
        & F.col("sent_dt").isNotNull()
    )
    return (
        skew_join(
            sends.withColumn(
                "campaign_code", translate("marketing_program", codes_by_program)
            ),
            controls,
            member_keys,
            "left_semi",
        )
        .groupBy(*member_keys, "channel", "campaign_id", "sent_dt")
        .agg(*alias_columns(activated="count(first_activated_dt) > 0"))
        .groupBy(*member_keys)
        .agg(
            *alias_columns(
                sends="count(*)",
                first_sent_dt="min(sent_dt)",
                activated="bool_or(activated)",
            )
        )
    )


def sends_after_optout(spark: SparkSession, source: str) -> DataFrame:
    """Find marketing emails sent to customers who had already opted out, for compliance auditing."""
    all_events, launches = read_tables(spark, source, "email_event", "launch_state")
    events = all_events.filter(
        is_valid_recipient_id() & F.col("event_captured_dt").isNotNull()
    )
    opt_outs = (
        events.filter("event_type = 'opt_out'")
        .groupBy(CUSTOMER_ID)
        .agg(*alias_columns(optout_dt="min(event_captured_dt)"))
    )
    exempt_campaigns = (
        launches.filter(F.col("marketing_strategy") == EXEMPT_STRATEGY)
        .select("campaign_id")
        .distinct()
    )
    sends = events.filter("event_type = 'sent'").selectExpr(
        CUSTOMER_ID, "campaign_id", "event_captured_dt AS sent_dt"
    )
    marketing_sends = skew_join(
        sends, broadcast_if_small(exempt_campaigns), ["campaign_id"], "left_anti"
    )
    return (
        skew_join(marketing_sends, opt_outs, [CUSTOMER_ID])
        .filter("sent_dt > optout_dt")
        .distinct()
        .withColumn(
            "days_after", F.datediff(cast_to_date("sent_dt"), cast_to_date("optout_dt"))
        )
    )


def _with_last_click(
    purchases: DataFrame, daily_clicks: DataFrame, days: int
) -> DataFrame:
    """Add the `campaign_id` of the account's latest click at most `days` days before each purchase, or null.

    A click's attribution interval ends on expiry or before the next click, so a purchase matches at most one.
    """

    def bin_index(day: Column) -> Column:
        return F.floor(day / max(BLOCK_DAYS, days))

    click_day = epoch_day("day").cast("bigint")
    purchase_day = epoch_day("trandate")
    next_click_day = F.lead(click_day).over(
        Window.partitionBy(ACCOUNT_ID).orderBy("day")
    )
    intervals = daily_clicks.select(
        "campaign_id",
        *alias_columns(
            clicker=ACCOUNT_ID,
            first_day=click_day,
            last_day=F.least(click_day + days, next_click_day - 1),
        ),
    )
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    cross_bin_intervals = intervals.filter(bin_index(last_day) > bin_index(first_day))
    binned_intervals = union_by_name(
        [
            intervals.withColumn("block", bin_index(first_day)),
            cross_bin_intervals.withColumn("block", bin_index(last_day)),
        ]
    )
    join_condition = (
        (F.col(ACCOUNT_ID) == F.col("clicker"))
        & (bin_index(purchase_day) == F.col("block"))
        & purchase_day.between(first_day, last_day)
    )
    # A shuffle hash join holds only the intervals in memory; skewed accounts' purchases need no sort and can be split across tasks.
    return purchases.join(
        binned_intervals.hint("shuffle_hash"), join_condition, "left"
    ).select(*purchases.columns, "campaign_id")


def click_purchase_attribution(
    spark: SparkSession, source: str, *, days: int = 7
) -> DataFrame:
    """Attribute each purchase to the last campaign the customer clicked within the `days` lookback window, if any.

    Clicks are deduplicated per account and day, so the date range bounds each account's row count. The join
    also co-locates an account's purchases, so only partial aggregates are shuffled afterwards.
    """
    transactions, events = read_tables(spark, source, "card_txn", "email_event")
    dated_purchases = PurchaseFilter().of(transactions).filter("trandate IS NOT NULL")
    purchases = deduplicate_transactions(dated_purchases, "trandate", "crm_amt_net")
    clicks = (
        events.filter("event_type = 'click'")
        .dropna(subset=[CUSTOMER_ID, "campaign_id", "event_captured_dt"])
        .withColumns(
            {ACCOUNT_ID: F.col(CUSTOMER_ID), "day": cast_to_date("event_captured_dt")}
        )
    )
    daily_clicks = get_first_per_key(
        clicks, [ACCOUNT_ID, "day"], [F.desc("event_captured_dt"), "campaign_id"]
    )
    return (
        _with_last_click(purchases, daily_clicks, days)
        .groupBy("campaign_id", ACCOUNT_ID)
        .agg(*alias_columns(purchases="count(*)", amount="sum(crm_amt_net)"))
        .groupBy("campaign_id")
        .agg(
            *alias_columns(
                purchases="sum(purchases)",
                amount=F.sum("amount").cast(MONEY_TOTAL),
                customers="count(*)",
            )
        )
    )
