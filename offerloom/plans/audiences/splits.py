"""Control groups, seed rows (test recipients) and incremental top-ups for existing audiences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.campaigns import CAMPAIGN_AUDIENCES, GOLDEN_AUDIENCE, RATE_AUDIENCE
from offerloom.functions.rules import flag, yes_no_flag
from offerloom.functions.text import is_valid_member_id
from offerloom.operators.audience import CELL_COLUMNS, Arms, Audience
from offerloom.operators.sampling import (
    DEFAULT_SEED,
    Share,
    holdout_bucket,
    with_control_group,
)
from offerloom.operators.seeds import make_seeds
from offerloom.operators.summaries import (
    pivot_contingency_table,
    require_same_row_count,
)
from offerloom.plans.audiences.targeting import get_segmented_accounts
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.scratch import materialize
from offerloom.sources.tables import ADD_FILES, PartitionedTable, partitioned_table
from offerloom.sources.warehouse import read_table

# Use exact sampling: top-up batches are too small for independent draws to approximate the target arm sizes.
TOP_UP_ARMS = Arms(
    drawn={"IR": 0.5, "IF3": 0.25}, strata=("crm_product",), otherwise="IF6", exact=True
)


def stratified_control_group(
    spark: SparkSession,
    source: str,
    *,
    strata: Sequence[str] = ("crm_product",),
    share: Share = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly hold out an exact share of the accounts in each stratum. Deterministic for a given seed."""
    accounts = read_table(spark, source, "account_details").select(ACCOUNT_ID, *strata)
    assigned = with_control_group(
        accounts,
        share,
        strata=strata,
        identity=[ACCOUNT_ID],
        seed=seed,
        size_into="stratum_size",
    )
    require_same_row_count(accounts, assigned, "the control split")
    return assigned


def hash_control_group(
    spark: SparkSession, source: str, *, percent: int = 10
) -> DataFrame:
    """Assign a stable holdout by hashing the account ID, so adding or removing accounts never reassigns others."""
    accounts = read_table(spark, source, "account_card")
    bucketed = accounts.select(
        ACCOUNT_ID, "crm_product", holdout_bucket(ACCOUNT_ID).alias("bucket")
    )
    return bucketed.withColumn("control_group", yes_no_flag(F.col("bucket") < percent))


def seed_rows(
    spark: SparkSession,
    source: str,
    *,
    campaign: str = GOLDEN_AUDIENCE.campaign_id,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate test recipients for a published audience, covering each cell in every state that affects email copy.

    Cells and states come from the campaign's config. Campaigns not in `CAMPAIGN_AUDIENCES` fall back to
    the spend-and-get config.
    """
    audience = CAMPAIGN_AUDIENCES.get(campaign, GOLDEN_AUDIENCE)
    members = (
        read_table(spark, source, "campaign_attribute")
        .filter(
            (F.col("campaign_code") == campaign)
            & F.col("control_group").isin("Y", "N")
            & is_valid_member_id()
        )
        .select(CUSTOMER_ID, *CELL_COLUMNS, "control_group", "threshold", "offer")
    )
    seeds = make_seeds(members, audience.seed_cell, audience.seed_sets, seed)
    return seeds.selectExpr(
        CUSTOMER_ID, "seed_set", f"* EXCEPT ({CUSTOMER_ID}, seed_set)"
    )


def seed_coverage(
    spark: SparkSession, source: str, *, campaign: str = GOLDEN_AUDIENCE.campaign_id
) -> DataFrame:
    """Count test recipients by control, activation and qualification flags to check each email variant is covered."""
    seeds = seed_rows(spark, source, campaign=campaign)
    if "spend_qualified_flag" not in seeds.columns:
        # Offers without a spend threshold have no spend-qualified recipients.
        seeds = seeds.withColumn("spend_qualified_flag", F.lit("N"))
    return pivot_contingency_table(
        seeds,
        ["control_group", "offer_activated_flag"],
        "spend_qualified_flag",
        ["N", "Y"],
    )


def insert_new_customers(
    table: PartitionedTable,
    eligible: DataFrame,
    audience: Audience,
    arms: Arms,
    seed: int,
) -> None:
    """Insert `eligible` customers not yet in the table, sampling arms and control groups within the new batch.

    `eligible` must contain only the customer ID and the strata columns, with one value per customer.
    """
    existing = table.read()
    new_customers = materialize(
        eligible.distinct().join(
            existing.select(CUSTOMER_ID).distinct(), CUSTOMER_ID, "left_anti"
        )
    )
    arm_assignments = arms.by_draws(
        arms.by_rules(new_customers.withColumn("origin", F.lit("added"))),
        [CUSTOMER_ID],
        seed,
    )
    new_members = with_control_group(
        arm_assignments,
        audience.control_share,
        strata=audience.control_strata,
        identity=[CUSTOMER_ID],
        seed=seed,
    )
    table.write(new_members.select(*existing.columns), change=ADD_FILES)


def audience_top_up(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add newly eligible accounts to the interest-rate audience, preserving existing arm and control assignments.

    The first run initializes the table with the members reported by the campaign system.
    """
    table = partitioned_table(
        spark, target, f"{RATE_AUDIENCE.campaign_id}_members", flag("origin = 'added'")
    )
    if not table.exists():
        table.write(
            read_table(spark, source, "campaign_attribute")
            .filter(
                (F.col("campaign_code") == RATE_AUDIENCE.campaign_id)
                & F.col(CUSTOMER_ID).isNotNull()
            )
            .select(CUSTOMER_ID, F.lit("kept").alias("origin"), "seg", "control_group")
            .distinct()
        )
    eligible = get_segmented_accounts(spark, source, RATE_AUDIENCE).select(
        F.col(ACCOUNT_ID).alias(CUSTOMER_ID), "crm_product"
    )
    insert_new_customers(table, eligible, RATE_AUDIENCE, TOP_UP_ARMS, seed)
    return table.read()
