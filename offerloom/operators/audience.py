"""Build a campaign audience from marketable accounts: assign arms and controls, then apply the output layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.dates import Period, as_date
from offerloom.functions.rules import Rule, first_match
from offerloom.operators.copies import number_duplicates
from offerloom.operators.offers import OfferConfig, limit_flag
from offerloom.operators.sampling import (
    DEFAULT_SEED,
    Share,
    assign_stratified_labels,
    exact_share,
    with_control_group,
)
from offerloom.operators.seeds import SPEND_OFFER_SEEDS, SeedSet, make_seeds
from offerloom.operators.wash import OPT_INS, WashConfig
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID

CELL_COLUMNS = ("crm_product", "crm_product_variant", "seg", "subseg")
DATE_COLUMNS = ("expiry_date", "campaign_start_date", "campaign_end_date")

# The columns that the mailing platform expects for spend-and-get and rate offer audiences.
SPEND_OFFER_LAYOUT = (
    CUSTOMER_ID,
    *CELL_COLUMNS,
    "threshold",
    "offer",
    "campaign_id",
    *DATE_COLUMNS,
    "control_group",
    "offer_activated_flag",
    "spend_qualified_flag",
)
RATE_OFFER_LAYOUT = (
    CUSTOMER_ID,
    "crm_product",
    "crm_product_variant",
    "control_group",
    "seg",
    "subseg",
    "threshold",
    "offer",
    "campaign_id",
    "channel",
    *DATE_COLUMNS,
    "offer_activated_flag",
)


@dataclass(frozen=True)
class ColumnSubsegments:
    """Sub-segments taken from an account column. Accounts with a null or excluded value are dropped."""

    column: str = "beco_grade"
    excluded: tuple[str, ...] = ()

    def assign(self, accounts: DataFrame) -> DataFrame:
        subsegment = F.col(self.column)
        return accounts.filter(
            subsegment.isNotNull() & ~subsegment.isin(*self.excluded)
        ).withColumn("subseg", subsegment)


@dataclass(frozen=True)
class Arms:
    """Treatment arms of an offer. Rows are sampled per stratum into the `drawn` arms; the rest follow `rules`.

    Each share is sampled independently from all rows, and a row sampled twice keeps the earlier arm, so
    only the first arm has an exact size. With `exact`, a single split allocates all shares exactly.
    """

    otherwise: str
    drawn: Mapping[str, Share] = field(default_factory=dict)
    rules: tuple[Rule, ...] = ()
    strata: tuple[str, ...] = ()
    exact: bool = False

    def by_rules(self, df: DataFrame) -> DataFrame:
        """Add `seg`, the rule-based arm that applies unless the row is sampled."""
        return df.withColumn("seg", first_match(self.rules, self.otherwise))

    def by_draws(self, df: DataFrame, id_cols: Sequence[str], seed: int) -> DataFrame:
        """Overwrite `seg` for the rows sampled into an arm."""
        if not self.drawn:
            return df
        splits = (
            [self.drawn]
            if self.exact
            else [{label: share} for label, share in self.drawn.items()]
        )
        arm_cols = [f"_arm_{index}" for index in range(len(splits))]
        for arm_col, shares in zip(arm_cols, splits):
            df = assign_stratified_labels(
                df, arm_col, shares, strata=self.strata, identity=id_cols, seed=seed
            )
        return df.withColumn("seg", F.coalesce(*arm_cols, "seg")).drop(*arm_cols)


@dataclass(frozen=True)
class Audience:
    """Configuration for selecting a campaign's members and assigning their offers.

    `expiry` defaults to the day after the start date. `fixed` maps columns to a constant string for all
    members. The `mailer_columns` are published as empty strings for the mailing platform to populate.
    """

    campaign_id: str
    period: Period
    wash: WashConfig
    segments: OfferConfig | ColumnSubsegments
    arms: Arms
    control_share: Share
    control_strata: tuple[str, ...] = ("subseg",)
    seed_cell: tuple[str, ...] = CELL_COLUMNS
    seed_sets: tuple[SeedSet, ...] = SPEND_OFFER_SEEDS
    layout: tuple[str, ...] = SPEND_OFFER_LAYOUT
    fixed: Mapping[str, str] = field(default_factory=dict)
    mailer_columns: tuple[str, ...] = ("offer_activated_flag", "spend_qualified_flag")
    expiry: date | str | None = None
    seed: int = DEFAULT_SEED

    @property
    def expiry_date(self) -> date:
        return (
            as_date(self.expiry)
            if self.expiry
            else self.period.start + timedelta(days=1)
        )

    def __post_init__(self):
        if self.expiry_date < self.period.start:
            raise ValueError(
                f"the expiry date {self.expiry_date} precedes the start date {self.period.start}"
            )
        for share in (self.control_share, *self.arms.drawn.values()):
            exact_share(share)


def select_candidates(segmented_df: DataFrame, audience: Audience) -> DataFrame:
    """Select the columns needed for sampling and sign-off, numbering duplicates so every row is unique."""
    columns = [
        ACCOUNT_ID,
        *CELL_COLUMNS,
        *OPT_INS,
        *audience.arms.strata,
        *audience.control_strata,
    ]
    if isinstance(audience.segments, OfferConfig):
        segmented_df = segmented_df.withColumn(
            "creditlimit_flag", limit_flag(audience.segments.cap)
        )
        columns += ["threshold", "offer", "creditlimit_flag"]
    columns += [column for column in audience.layout if column in segmented_df.columns]
    return number_duplicates(
        audience.arms.by_rules(segmented_df).select(*dict.fromkeys(columns))
    )


def filter_offer_eligible(candidates: DataFrame) -> DataFrame:
    """Drop candidates in tiers that are not sent an offer."""
    return (
        candidates.filter("offer IS NOT NULL")
        if "offer" in candidates.columns
        else candidates
    )


def assign_arms(candidates: DataFrame, arms: Arms, seed: int) -> DataFrame:
    """Assign the final `seg` to all candidates, including those without an offer."""
    return arms.by_draws(candidates, candidates.columns, seed)


def assign_members(candidates: DataFrame, audience: Audience) -> DataFrame:
    """Assign arms across all candidates, then sample the control group from those eligible for an offer."""
    return with_control_group(
        filter_offer_eligible(assign_arms(candidates, audience.arms, audience.seed)),
        audience.control_share,
        strata=audience.control_strata,
        identity=candidates.columns,
        seed=audience.seed,
    )


def apply_layout(members: DataFrame, audience: Audience) -> DataFrame:
    """Project members onto the audience's layout. Raise `ValueError` if a layout column has no source."""
    dates = (audience.expiry_date, audience.period.start, audience.period.end)
    literals = {
        **dict.fromkeys(audience.mailer_columns, ""),
        "campaign_id": audience.campaign_id,
        **{column: day.isoformat() for column, day in zip(DATE_COLUMNS, dates)},
        **audience.fixed,
    }
    members = members.withColumnRenamed(ACCOUNT_ID, CUSTOMER_ID)
    if missing_cols := [
        column
        for column in audience.layout
        if column not in (*literals, *members.columns)
    ]:
        raise ValueError(
            f"the layout's columns {missing_cols} are not the account's, nor `fixed`, nor `mailer_columns`"
        )
    return members.select(
        *[
            F.lit(literals[name]).alias(name) if name in literals else name
            for name in audience.layout
        ]
    )


def published_rows(members: DataFrame, audience: Audience) -> DataFrame:
    """Build the mailing platform export: members in the audience's layout, plus seed (test) rows copied from them."""
    output_df = apply_layout(members, audience)
    seeds = make_seeds(output_df, audience.seed_cell, audience.seed_sets, audience.seed)
    return output_df.unionByName(seeds.select(*output_df.columns))
