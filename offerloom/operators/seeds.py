"""Seed records (test recipients): copies of audience rows with synthetic IDs, used to proof every mailing variant."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.rules import alias_columns, translate
from offerloom.functions.text import TEST_MARKER
from offerloom.operators.joins import union_by_name
from offerloom.operators.ordering import with_row_number
from offerloom.operators.sampling import DEFAULT_SEED, sampling_hash
from offerloom.operators.summaries import frequencies
from offerloom.sources.schemas import CUSTOMER_ID


@dataclass(frozen=True)
class SeedSet:
    """Specification for one seed row per audience cell. Treated rows get `flags`; control rows get 'N'.

    The source row is chosen at random, or by the maximum of column `highest` if set. Sets with the
    same `draw` copy the same row. Cells with fewer than `min_rows` rows are skipped.
    """

    flags: Mapping[str, str]
    draw: str
    with_controls: bool = False
    highest: str | None = None
    min_rows: int = 1


def _seed_flags(activated: str, qualified: str) -> dict[str, str]:
    return {"offer_activated_flag": activated, "spend_qualified_flag": qualified}


SPEND_OFFER_SEEDS = (
    SeedSet(
        _seed_flags("Y", "N"),
        "highest threshold",
        with_controls=True,
        highest="threshold",
    ),
    SeedSet(_seed_flags("Y", "Y"), "activated and qualified", min_rows=2),
    SeedSet(_seed_flags("N", "Y"), "qualified only"),
    SeedSet(_seed_flags("N", "N"), "neither"),
)
ACTIVATION_SEEDS = (
    SeedSet({"offer_activated_flag": "Y"}, "any", with_controls=True),
    SeedSet({"offer_activated_flag": "N"}, "any", with_controls=True),
)


def is_seed() -> Column:
    """Return whether a published row is a seed row generated by `make_seeds`."""
    return F.col(CUSTOMER_ID).rlike(rf"(?s)\A{TEST_MARKER}_.*_SEED_[0-9]+\z")


def _select_seed_rows(
    audience: DataFrame,
    group_keys: Sequence[str],
    seed_sets: Sequence[SeedSet],
    seed: int,
) -> DataFrame:
    """Select one row per group and `seed_set`, without its customer ID and with the group's row count in `_rows`.

    The ID is not copied, so rows that differ only by ID are deduplicated first, keeping the maximum hash per draw.
    """
    copied_columns = [column for column in audience.columns if column != CUSTOMER_ID]
    max_hashes = {
        f"_ticket_{i}": F.max(sampling_hash(["_row"], seed, f"seed {seed_set.draw}"))
        for i, seed_set in enumerate(seed_sets)
    }

    def select_row(seed_set: SeedSet, hash_column: str) -> Column:
        priority_columns = (
            [F.col(seed_set.highest).alias("_highest")] if seed_set.highest else []
        )
        return F.max(
            F.struct(
                *priority_columns, hash_column, F.struct(*copied_columns).alias("row")
            )
        )["row"]

    return (
        audience.withColumn("_row", F.xxhash64(*audience.columns))
        .groupBy(*copied_columns)
        .agg(*alias_columns(_rows="count(*)", **max_hashes))
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                _rows="sum(_rows)",
                _picks=F.array(*map(select_row, seed_sets, max_hashes)),
            )
        )
        .select("_rows", F.posexplode("_picks"))
        .selectExpr("col.*", "pos + 1 AS seed_set", "_rows")
    )


def make_seeds(
    audience: DataFrame,
    cell_keys: Sequence[str],
    seed_sets: Sequence[SeedSet] = SPEND_OFFER_SEEDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build seed rows with the audience's columns, `seed_set` and IDs of the form 'TEST_<product>_SEED_<n>'.

    n is the row number ordered by `seed_set`, then `cell_keys`, then `control_group`.
    """
    group_keys = [*cell_keys, "control_group"]
    is_treated = F.col("control_group") == "N"

    def lookup_by_seed_set(values: Iterable[Any]) -> Column:
        return translate("seed_set", dict(enumerate(values, 1)))

    flags = {
        name: F.when(
            is_treated,
            lookup_by_seed_set(seed_set.flags.get(name, "N") for seed_set in seed_sets),
        ).otherwise("N")
        for name in dict.fromkeys(
            name for seed_set in seed_sets for name in seed_set.flags
        )
    }
    seed_rows = (
        _select_seed_rows(audience, group_keys, seed_sets, seed)
        .filter(
            F.col("_rows")
            >= lookup_by_seed_set(seed_set.min_rows for seed_set in seed_sets)
        )
        .filter(
            is_treated
            | lookup_by_seed_set(seed_set.with_controls for seed_set in seed_sets)
        )
        .drop("_rows")
        .withColumns(flags)
    )
    test_id = F.concat_ws(
        "_",
        F.lit(TEST_MARKER),
        F.coalesce("crm_product", F.lit("NA")),
        F.lit("SEED"),
        "_n",
    )
    numbered = with_row_number(
        seed_rows,
        [F.asc_nulls_last(column) for column in ("seed_set", *group_keys)],
        "_n",
    )
    return numbered.select(test_id.alias(CUSTOMER_ID), *seed_rows.columns)


def audit_seeds(
    published: DataFrame, cell_keys: Sequence[str], seed_sets: Sequence[SeedSet]
) -> DataFrame:
    """Count a published audience's expected (`due`) and actual (`found`) seed rows by cell, control group and flags."""
    group_keys = [*cell_keys, "control_group"]
    is_treated = F.col("control_group") == "N"
    flag_columns = [
        name
        for name in published.columns
        if any(name in seed_set.flags for seed_set in seed_sets)
    ]

    def build_expected_seed(seed_set: SeedSet) -> Column:
        flag_values = [
            F.when(is_treated, seed_set.flags.get(name, "N")).otherwise("N").alias(name)
            for name in flag_columns
        ]
        is_expected = (F.col("n") >= seed_set.min_rows) & (
            is_treated | F.lit(seed_set.with_controls)
        )
        return F.struct(*flag_values, is_expected.alias("due"))

    expected = frequencies(published.filter(~is_seed()), *group_keys).select(
        *group_keys, F.inline(F.array(*map(build_expected_seed, seed_sets)))
    )
    actual = published.filter(is_seed()).select(
        *group_keys, *flag_columns, F.lit(True).alias("found")
    )
    return (
        union_by_name([expected.filter("due"), actual])
        .groupBy(*group_keys, *flag_columns)
        .agg(*alias_columns(due="count(due)", found="count(found)"))
    )
