"""Sub-segments, personalised spend thresholds and rewards for a spend-and-get campaign."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.money import coalesce_zero, ceil_to_multiple
from offerloom.functions.rules import any_of, first_match, translate
from offerloom.operators.joins import skew_join, left_join_skewed_right
from offerloom.operators.spend import PurchaseFilter, quarterly_spend, window_spend
from offerloom.sources.schemas import ACCOUNT_ID

SCORE_COLUMNS = (
    "y_sch_no",
    "y_sch_more_under_500",
    "y_sch_more_over_500",
    "y_sch_less",
)
THRESHOLD_CAP = 6000
THRESHOLD_STEP = 100

# Spend measures that a threshold can be based on: name -> (aggregation function, output column).
SPEND_MEASURES = {
    "monthly": (window_spend, "avg_amt"),
    "international_quarterly": (quarterly_spend, "intl_avg_q_amt"),
}


@dataclass(frozen=True)
class ScoreFilter:
    """Filter for propensity scores by model, product and optionally month. A model with no products matches any."""

    models: Mapping[str, tuple[str, ...]]
    month: str | None = None
    distinct: bool = True

    def of(self, scores: DataFrame) -> DataFrame:
        condition = any_of(
            (F.col("score_model") == model)
            & (F.col("crm_product").isin(*products) if products else F.lit(True))
            for model, products in self.models.items()
        )
        if self.month:
            condition &= F.col("year_month") == self.month
        filtered = scores.filter(condition).select(
            ACCOUNT_ID, "crm_product", *SCORE_COLUMNS
        )
        return filtered.distinct() if self.distinct else filtered


@dataclass(frozen=True)
class Tier:
    """A sub-segment. `when` may reference `spend` (0 without purchases), the scores and the account's columns.

    The threshold is either the account's spend plus `uplift` or the fixed amount `flat`. A tier
    without an `offer` is reported but not mailed.
    """

    label: str
    when: str
    offer: str | None = None
    uplift: int | None = None
    flat: int | None = None

    def __post_init__(self):
        if self.offer is not None and (self.uplift is None) == (self.flat is None):
            raise ValueError(
                f"tier {self.label} has an offer and needs either an uplift or a flat threshold"
            )


@dataclass(frozen=True)
class OfferConfig:
    """Configuration for assigning accounts to tiers. The first matching tier applies."""

    purchases: PurchaseFilter
    scores: ScoreFilter
    tiers: tuple[Tier, ...]
    measure: str = "monthly"
    cap: int = THRESHOLD_CAP
    step: int = THRESHOLD_STEP
    cap_at_limit: bool = False

    def __post_init__(self):
        if self.measure not in SPEND_MEASURES:
            raise ValueError(
                f"unknown spend measure {self.measure!r}; choose from {sorted(SPEND_MEASURES)}"
            )
        if self.purchases.period is None:
            raise ValueError("a monthly average needs a period of purchases")


def with_scores(accounts: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the four score columns, null where missing or NaN. An account scored twice gets two rows."""
    # Spark orders NaN above every number, so it would pass every cut-off.
    cleaned_scores = [
        F.nanvl(column, F.lit(None)).alias(column) for column in SCORE_COLUMNS
    ]
    return left_join_skewed_right(
        accounts, scores.select(ACCOUNT_ID, *cleaned_scores), [ACCOUNT_ID]
    )


def assign_offers(
    accounts: DataFrame, transactions: DataFrame, scores: DataFrame, config: OfferConfig
) -> DataFrame:
    """Add `measured_spend` (null without purchases), `spend`, the scores and the columns from `with_tiers`."""
    aggregate_spend, measure_column = SPEND_MEASURES[config.measure]
    spend = aggregate_spend(transactions, config.purchases).select(
        ACCOUNT_ID, F.col(measure_column).alias("measured_spend")
    )
    accounts_with_spend = skew_join(accounts, spend, [ACCOUNT_ID], "left").withColumn(
        "spend", coalesce_zero("measured_spend")
    )
    return with_tiers(
        with_scores(accounts_with_spend, config.scores.of(scores)), config
    )


def with_tiers(accounts: DataFrame, config: OfferConfig) -> DataFrame:
    """Add `subseg`, `raw_threshold`, the capped `threshold` and `offer`; drop rows that match no tier."""
    mailed_tiers = [tier for tier in config.tiers if tier.offer is not None]
    raw_thresholds = {
        tier.label: (
            tier.flat
            if tier.uplift is None
            else ceil_to_multiple(F.col("spend") + tier.uplift, config.step)
        )
        for tier in mailed_tiers
    }
    caps = [F.lit(config.cap), *([F.col("creditlimit")] if config.cap_at_limit else [])]
    capped_threshold = F.when(
        F.col("raw_threshold").isNotNull(), F.least("raw_threshold", *caps)
    )
    return (
        accounts.withColumn(
            "subseg", first_match((tier.label, tier.when) for tier in config.tiers)
        )
        .filter("subseg IS NOT NULL")
        .withColumn("raw_threshold", translate("subseg", raw_thresholds).cast("bigint"))
        .withColumns(
            {
                "threshold": capped_threshold.cast("int"),
                "offer": translate(
                    "subseg", {tier.label: tier.offer for tier in mailed_tiers}
                ).cast("string"),
            }
        )
    )


def limit_flag(cap: int = THRESHOLD_CAP) -> Column:
    """Return a review reason if `raw_threshold` exceeds the credit limit (checked first) or the cap, else null."""
    return first_match(
        [
            ("threshold > Cl", "raw_threshold > creditlimit"),
            (f"Spend threshold > {cap}", F.col("raw_threshold") > cap),
        ]
    )


class Band(NamedTuple):
    highest: int | None
    label: str
    column: str


# Threshold bands: inclusive upper bound, chart label and column name in wide tables.
THRESHOLD_BANDS = (
    Band(1000, "$1000", "upto_1000"),
    Band(1199, "$1001-$1199", "to_1199"),
    Band(1499, "$1200-$1499", "to_1499"),
    Band(1999, "$1500-$2000", "to_1999"),
    Band(3000, "$2001-$3000", "to_3000"),
    Band(4000, "$3001-$4000", "to_4000"),
    Band(6000, "$4001-$6000", "to_6000"),
    Band(None, "$6000+", "over_6000"),
)


def threshold_band(bands: tuple[Band, ...] = THRESHOLD_BANDS) -> Column:
    """Return the label of the band containing `threshold`, or null for a null threshold."""
    threshold = F.col("threshold")
    return first_match(
        (
            band.label,
            (
                threshold.isNotNull()
                if band.highest is None
                else threshold <= band.highest
            ),
        )
        for band in bands
    )
