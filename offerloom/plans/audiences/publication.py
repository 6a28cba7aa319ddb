"""Build a campaign's audience from the account tables and publish it for the mailing platform."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from importlib import resources
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from offerloom.campaigns import (
    GOLDEN_AUDIENCE,
    PRODUCT_LEDGERS,
    RATE_AUDIENCE,
    SCORE_MODELS,
    TRAVEL,
)
from offerloom.functions.dates import Period
from offerloom.operators.audience import (
    Audience,
    assign_members,
    select_candidates,
    published_rows,
    filter_offer_eligible,
)
from offerloom.operators.sampling import DEFAULT_SEED, Share
from offerloom.operators.seeds import is_seed
from offerloom.operators.spend import PurchaseFilter
from offerloom.operators.summaries import (
    frequencies,
    find_duplicate_keys,
    require_same_row_count,
)
from offerloom.operators.wash import OPT_INS, count_waterfall, passes_wash
from offerloom.plans.audiences.marketable import get_washed_accounts
from offerloom.plans.audiences.specification import parse_audience
from offerloom.plans.audiences.targeting import with_segments
from offerloom.plans.findings import record_findings
from offerloom.session import run_concurrently
from offerloom.sources.audiences import AUDIENCE_SUFFIX
from offerloom.sources.schemas import ACCOUNT_ID
from offerloom.sources.scratch import materialize, output_location
from offerloom.sources.tables import output_table

EXAMPLE_SPECIFICATION = "boost_campaign.toml"


def build_candidates(
    spark: SparkSession, source: str, audience: Audience
) -> tuple[DataFrame, DataFrame]:
    """Return the washed accounts and sampling candidates, both materialized so each source table is read once."""
    washed_accounts = materialize(get_washed_accounts(spark, source, audience.wash))
    segmented = with_segments(
        spark, source, washed_accounts.filter(passes_wash(audience.wash)), audience
    )
    return washed_accounts, materialize(select_candidates(segmented, audience))


def publish_audience(
    spark: SparkSession, source: str, audience: Audience, target: str | None = None
) -> DataFrame:
    """Overwrite the `<campaign_id>_audience` table with the members and seed rows, and return the members.

    The existing table is left unchanged if random assignment changes the row count. Summary metrics
    for sign-off are stored alongside the table as findings.
    """
    target, table = (
        output_location(spark, target),
        audience.campaign_id + AUDIENCE_SUFFIX,
    )
    washed_accounts, candidates = build_candidates(spark, source, audience)
    members = materialize(assign_members(candidates, audience))
    rows = published_rows(members, audience)

    def validate_row_count(written: DataFrame) -> None:
        require_same_row_count(
            filter_offer_eligible(candidates),
            written.filter(~is_seed()),
            "the control split",
        )

    published, _ = run_concurrently(
        spark,
        lambda: output_table(spark, target, table).replace(
            rows, check=validate_row_count
        ),
        lambda: record_findings(
            spark, target, table, _findings(washed_accounts, members)
        ),
    )
    return published.filter(~is_seed())


def _findings(washed_accounts: DataFrame, members: DataFrame) -> dict[str, DataFrame]:
    findings = {
        "waterfall": count_waterfall(washed_accounts).drop("running_total"),
        "members": frequencies(
            members, "crm_product", "subseg", "seg", "control_group"
        ),
        "treated by opt-in": frequencies(
            members.filter("control_group = 'N'"), *OPT_INS
        ),
        "repeated customer": find_duplicate_keys(members, ACCOUNT_ID),
    }
    if "creditlimit_flag" in members.columns:
        over_limit = members.filter("creditlimit_flag IS NOT NULL")
        findings["threshold too high"] = frequencies(
            over_limit, "subseg", "creditlimit_flag"
        )
    return findings


def _lookup_products(
    products: Sequence[str], known: Mapping[str, Any], description: str
) -> list:
    if not products or not set(products) <= set(known):
        raise ValueError(
            f"the products {list(products)} cannot be used: only {list(known)} have {description}"
        )
    return [known[product] for product in products]


def _purchase_filter_for_products(
    purchases: PurchaseFilter,
    products: Sequence[str],
    start: date | str,
    end: date | str,
) -> PurchaseFilter:
    """Return a copy of the purchase filter that uses the given products' ledgers and date range."""
    ledgers = sum(_lookup_products(products, PRODUCT_LEDGERS, "ledgers"), ())
    return replace(purchases.during(start, end), ledgers=ledgers)


def _score_models_for_products(products: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Group the given products by their scoring model."""
    models = _lookup_products(products, SCORE_MODELS, "a score model")
    return {
        model: tuple(product for product in products if SCORE_MODELS[product] == model)
        for model in models
    }


def golden_audience(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    products: Sequence[str] = GOLDEN_AUDIENCE.wash.products,
    start: date | str = GOLDEN_AUDIENCE.period.start,
    end: date | str = GOLDEN_AUDIENCE.period.end,
    expiry: date | str | None = None,
    spend_start: date | str = GOLDEN_AUDIENCE.segments.purchases.period.start,
    spend_end: date | str = GOLDEN_AUDIENCE.segments.purchases.period.end,
    score_month: str = GOLDEN_AUDIENCE.segments.scores.month,
    cap_at_limit: bool = GOLDEN_AUDIENCE.segments.cap_at_limit,
    arm_share: Share = GOLDEN_AUDIENCE.arms.drawn["SCH"],
    control_share: Share = GOLDEN_AUDIENCE.control_share,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the shopping-card spend-and-get audience, with per-account thresholds and a control group per tier.

    Tiers are based on spend on the products' ledgers from `spend_start` to `spend_end` and on their model scores
    for `score_month`. `arm_share` of each product's accounts are sampled for the general offer; the rest get their
    retail partner's offer. `expiry` defaults to the day after `start`.
    """
    offer_config = replace(
        GOLDEN_AUDIENCE.segments,
        purchases=_purchase_filter_for_products(
            GOLDEN_AUDIENCE.segments.purchases, products, spend_start, spend_end
        ),
        scores=replace(
            GOLDEN_AUDIENCE.segments.scores,
            models=_score_models_for_products(products),
            month=score_month,
        ),
        cap_at_limit=cap_at_limit,
    )
    audience = replace(
        GOLDEN_AUDIENCE,
        period=Period(start, end),
        expiry=expiry,
        wash=replace(GOLDEN_AUDIENCE.wash, products=tuple(products)),
        segments=offer_config,
        arms=replace(GOLDEN_AUDIENCE.arms, drawn={"SCH": arm_share}),
        control_share=control_share,
        seed=seed,
    )
    return publish_audience(spark, source, audience, target)


def travel_audience(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    product: str = TRAVEL.wash.products[0],
    start: date | str = TRAVEL.period.start,
    end: date | str = TRAVEL.period.end,
    expiry: date | str | None = None,
    spend_start: date | str = TRAVEL.segments.purchases.period.start,
    spend_end: date | str = TRAVEL.segments.purchases.period.end,
    cap_at_limit: bool = TRAVEL.segments.cap_at_limit,
    control_share: Share = TRAVEL.control_share,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the travel-card audience, with international spend thresholds and a control group per tier.

    Tiers are based on international spend on the product's ledgers from `spend_start` to `spend_end` and on
    its model scores. `expiry` defaults to the day after `start`.
    """
    purchase_filter = _purchase_filter_for_products(
        TRAVEL.segments.purchases, [product], spend_start, spend_end
    )
    score_filter = replace(
        TRAVEL.segments.scores,
        models=dict.fromkeys(_score_models_for_products([product]), ()),
    )
    audience = replace(
        TRAVEL,
        period=Period(start, end),
        expiry=expiry,
        wash=replace(TRAVEL.wash, products=(product,)),
        segments=replace(
            TRAVEL.segments,
            purchases=purchase_filter,
            scores=score_filter,
            cap_at_limit=cap_at_limit,
        ),
        control_share=control_share,
        seed=seed,
    )
    return publish_audience(spark, source, audience, target)


def rate_audience(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    product: str = RATE_AUDIENCE.wash.products[0],
    start: date | str = RATE_AUDIENCE.period.start,
    end: date | str = RATE_AUDIENCE.period.end,
    expiry: date | str | None = None,
    spend_start: date | str = RATE_AUDIENCE.wash.activity.period.start,
    spend_end: date | str = RATE_AUDIENCE.wash.activity.period.end,
    low_rate_share: Share = RATE_AUDIENCE.arms.drawn["IR"],
    three_month_share: Share = RATE_AUDIENCE.arms.drawn["IF3"],
    control_share: Share = RATE_AUDIENCE.control_share,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the interest-rate audience of low-risk transactors, in three arms with a control group each.

    A transactor is an account with a purchase on the product's ledgers from `spend_start` to `spend_end`.
    `low_rate_share` of them get the low rate. A second sample of `three_month_share` is drawn from the full
    audience. Accounts without the low rate get three interest-free months if they are in that sample, and
    six otherwise. `expiry` defaults to the day after `start`.
    """
    activity_filter = _purchase_filter_for_products(
        RATE_AUDIENCE.wash.activity, [product], spend_start, spend_end
    )
    audience = replace(
        RATE_AUDIENCE,
        period=Period(start, end),
        expiry=expiry,
        wash=replace(RATE_AUDIENCE.wash, products=(product,), activity=activity_filter),
        arms=replace(
            RATE_AUDIENCE.arms, drawn={"IR": low_rate_share, "IF3": three_month_share}
        ),
        control_share=control_share,
        seed=seed,
    )
    return publish_audience(spark, source, audience, target)


def read_specification(path: str | None) -> Audience:
    """Load an audience from a TOML file, or from the bundled example if no path is given."""
    spec_file = (
        Path(path) if path else resources.files(__package__) / EXAMPLE_SPECIFICATION
    )
    return parse_audience(spec_file.read_text(encoding="utf-8"))


def configured_campaign_audience(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    specification: str | None = None,
) -> DataFrame:
    """Publish a new campaign's audience from the TOML file `specification` (defaults to the bundled example)."""
    return publish_audience(spark, source, read_specification(specification), target)
