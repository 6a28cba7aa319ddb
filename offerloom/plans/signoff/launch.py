"""Final pre-launch checks for newly built audiences."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.campaigns import (
    AUDIENCES,
    DEALER_ARMS,
    MERCHANT_SPLIT_PRODUCT,
    GOLDEN_AUDIENCE,
    IS_LEAD_DEALER,
)
from offerloom.functions.rules import first_match, alias_columns, translate
from offerloom.functions.text import is_valid_member_id, format_thousands
from offerloom.operators.audience import Audience, assign_arms
from offerloom.operators.joins import skew_join, union_by_name
from offerloom.operators.offers import threshold_band
from offerloom.operators.sampling import DEFAULT_SEED
from offerloom.operators.seeds import audit_seeds, is_seed
from offerloom.operators.summaries import (
    contingency_table,
    frequencies,
    find_duplicate_keys,
    share_within,
    value_range,
)
from offerloom.operators.wash import passes_wash
from offerloom.plans.audiences.publication import (
    build_candidates,
    publish_audience,
    read_specification,
)
from offerloom.plans.findings import record_findings
from offerloom.plans.signoff.volumes import count_cells, count_leads, count_optins
from offerloom.session import run_concurrently
from offerloom.sources.audiences import (
    AUDIENCE_SUFFIX,
    to_campaign_attributes,
    resolve_location,
    read_audience,
)
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.scratch import materialize, output_location
from offerloom.sources.tables import output_table
from offerloom.sources.warehouse import read_tables

GENERAL_ARM = "SCH"


def summarize_threshold_bands(members_df: DataFrame, card_df: DataFrame) -> DataFrame:
    """Summarize counts, duplicates and value ranges per campaign, sub-segment and threshold band, including empty cells."""
    member_keys = ["campaign_code", CUSTOMER_ID]
    group_keys = ["campaign_code", "subseg", "threshold_range"]
    joined_df = skew_join(
        members_df, find_duplicate_keys(members_df, *member_keys), member_keys, "left"
    )
    joined_df = skew_join(
        joined_df,
        card_df.select(F.col(ACCOUNT_ID).alias(CUSTOMER_ID), "crm_otb_amt"),
        [CUSTOMER_ID],
        "left",
    )
    group_count_exprs = alias_columns(
        treated_num="count_if(control_group = 'N')",
        control_num="count_if(control_group = 'Y')",
    )
    range_exprs = [
        *value_range("threshold", "threshold"),
        *value_range("crm_otb_amt", "otb"),
    ]
    cells_df = materialize(
        joined_df.withColumn(
            "threshold_range", F.coalesce(threshold_band(), F.lit("none"))
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(num="count(*)", repeated_rows="count(dupe_count)"),
            *range_exprs,
            *group_count_exprs,
        )
        .drop("no_threshold")
    )
    grid_df = contingency_table(cells_df, group_keys[1:], within=group_keys[:1]).select(
        *group_keys
    )
    count_columns = ["num", "repeated_rows", "no_otb", "treated_num", "control_num"]
    filled_df = skew_join(grid_df, cells_df, group_keys, "left").fillna(
        0, count_columns
    )
    return filled_df.select(
        F.col("campaign_code").alias("campaign_id"),
        *group_keys[1:],
        "num",
        share_within("num", "campaign_code", "subseg").alias("share"),
        *cells_df.drop(*group_keys, "num").columns,
        format_thousands("treated_num").alias("num_leads"),
    )


def _audit_campaign_seeds(
    audience_df: DataFrame, campaigns: Mapping[str, Audience]
) -> DataFrame:
    """Run `audit_seeds` using the audience's campaign specification, serializing each cell and its flags as JSON."""
    first_row = audience_df.select("campaign_id").first()
    if first_row and first_row.campaign_id not in campaigns:
        raise ValueError(
            f"the test rows of {first_row.campaign_id} cannot be checked without its specification"
        )
    spec = campaigns[first_row.campaign_id] if first_row else None
    audit_df = audit_seeds(
        audience_df, spec.seed_cell if spec else (), (spec or GOLDEN_AUDIENCE).seed_sets
    )
    cell_json = F.to_json(
        F.struct(*audit_df.drop("due", "found").columns), {"ignoreNullFields": "false"}
    )
    campaign_id = F.lit(spec and spec.campaign_id).cast("string")
    return audit_df.select(
        *alias_columns(
            campaign_id=campaign_id,
            cell=cell_json,
            due="due",
            found="found",
            passed="due = found",
        )
    )


def audience_signoff(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    audiences: Sequence[str] = (),
    specifications: Sequence[str] = (),
) -> DataFrame:
    """Sign off published audiences: volumes, repeated customers and value ranges per sub-segment and threshold band.

    Each of `audiences` is a table in the target, a path or `catalog:DATABASE.TABLE`. Without any, the standing
    campaigns, the example and the `specifications` are published first. A configured campaign's test rows are
    checked by its file among those. Stored beside the result are `audience_signoff_cells` (sub-segment by arm by
    control group), `_leads`, `_optins` and `_test_rows`.
    """
    target = output_location(spark, target)
    all_specs = [
        *AUDIENCES,
        read_specification(None),
        *map(read_specification, specifications),
    ]
    campaigns = {campaign.campaign_id: campaign for campaign in all_specs}
    if not audiences:
        publish = functools.partial(publish_audience, spark, source, target=target)
        run_concurrently(
            spark,
            *[functools.partial(publish, campaign) for campaign in campaigns.values()],
        )
        audiences = [name + AUDIENCE_SUFFIX for name in campaigns]
    audience_dfs = [
        read_audience(spark, resolve_location(audience, target))
        for audience in audiences
    ]
    members_df = union_by_name(
        to_campaign_attributes(df.filter(~is_seed())) for df in audience_dfs
    )
    card_df, eligibility_df = read_tables(
        spark, source, "account_card", "account_eligibility"
    )
    results = {
        "_test_rows": union_by_name(
            _audit_campaign_seeds(df, campaigns) for df in audience_dfs
        ),
        "_cells": count_cells(members_df),
        "_leads": count_leads(members_df),
        "_optins": count_optins(members_df, eligibility_df),
        "": summarize_threshold_bands(members_df, card_df),
    }

    def write_result(suffix: str) -> DataFrame:
        return output_table(spark, target, f"audience_signoff{suffix}").replace(
            results[suffix]
        )

    return run_concurrently(
        spark, *[functools.partial(write_result, suffix) for suffix in results]
    )[-1]


def dealer_arm_check(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Check that each account's offer arm matches its dealer group, both as sampled with `seed` and as reported.

    The recorded findings count each arm per dealer group and list the dealers with missing or incorrect arms.
    """
    washed_df, candidates_df = build_candidates(spark, source, GOLDEN_AUDIENCE)
    attributes_df, card_df = read_tables(
        spark, source, "campaign_attribute", "account_card"
    )
    reported_df = attributes_df.filter(
        (F.col("campaign_code") == GOLDEN_AUDIENCE.campaign_id) & is_valid_member_id()
    )
    assignments_by_source = {
        "drawn": assign_arms(candidates_df, GOLDEN_AUDIENCE.arms, seed),
        "reported": reported_df.withColumnRenamed(CUSTOMER_ID, ACCOUNT_ID),
    }
    assignment_dfs = [
        df.select(ACCOUNT_ID, "crm_product", "seg", F.lit(name).alias("origin"))
        for name, df in assignments_by_source.items()
    ]
    marketable_df = washed_df.filter(passes_wash(GOLDEN_AUDIENCE.wash)).selectExpr(
        ACCOUNT_ID, "crm_product", "'marketable' AS origin"
    )
    product_accounts_df = union_by_name([*assignment_dfs, marketable_df]).filter(
        F.col("crm_product") == MERCHANT_SPLIT_PRODUCT
    )
    is_valid_arm = F.col("seg").isin(
        GENERAL_ARM, translate("dealer_group", DEALER_ARMS)
    )
    counts_df = materialize(
        frequencies(
            skew_join(product_accounts_df, card_df, [ACCOUNT_ID], "left"),
            "origin",
            "top_dealer_name",
            "seg",
        )
        .withColumn("dealer_group", first_match([("LEAD", IS_LEAD_DEALER)], "OTHER"))
        .withColumn(
            "outcome",
            first_match(
                [("no_arm", "seg IS NULL"), ("right_arm", is_valid_arm)], "wrong_arm"
            ),
        )
    )
    arm_counts_df = counts_df.filter("origin != 'marketable'").withColumnRenamed(
        "origin", "source"
    )
    misassigned_df = arm_counts_df.filter("outcome != 'right_arm'").select(
        "source", "outcome", "top_dealer_name", "seg", "n"
    )
    arm_totals_df = arm_counts_df.groupBy("source", "dealer_group", "seg").agg(
        F.sum("n").alias("n")
    )
    record_findings(
        spark,
        target,
        "dealer_arm_check",
        {"arms": arm_totals_df, "dealer without its arm": misassigned_df},
    )

    def sum_counts_where(condition: str) -> str:
        return f"sum(if({condition}, n, 0))"

    dealer_groups_df = spark.range(1).select(
        F.explode(F.lit(list(DEALER_ARMS))).alias("dealer_group")
    )
    outcome_exprs = {
        name: sum_counts_where(f"origin = source AND outcome = '{name}'")
        for name in ("right_arm", "wrong_arm", "no_arm")
    }
    return (
        union_by_name([counts_df, dealer_groups_df])
        .withColumn("source", F.explode(F.lit(list(assignments_by_source))))
        .groupBy("source", "dealer_group")
        .agg(
            *alias_columns(
                marketable=sum_counts_where("origin = 'marketable'"),
                num=sum_counts_where("origin = source"),
                **outcome_exprs,
            ),
            *alias_columns(
                sch_num=sum_counts_where(f"origin = source AND seg = '{GENERAL_ARM}'")
            ),
        )
    )
