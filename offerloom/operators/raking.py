"""Raking (iterative proportional fitting): weight a sample so that its marginal totals match another's."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.operators.joins import skew_join
from offerloom.sources.scratch import materialize

# Relative weight changes within this tolerance are only rounding error, so iteration can stop.
CONVERGENCE_TOLERANCE = 1e-14


def _with_weights(
    cells: DataFrame, multipliers: Mapping[str, DataFrame], into: str = "weight"
) -> DataFrame:
    """Add each cell's weight, the product of the multipliers for its factor levels."""
    cells = cells.withColumn(into, F.lit(1.0))
    for factor, factor_multipliers in multipliers.items():
        joined = skew_join(cells, factor_multipliers, [factor], match_nulls=True)
        cells = joined.withColumn(into, F.col(into) * F.col("_multiplier")).drop(
            "_multiplier"
        )
    return cells


def rake(
    cells: DataFrame, factors: Sequence[str], *, size: str, goal: str, passes: int
) -> DataFrame:
    """Add the `weight` per sampled row to `cells`, which holds both samples' counts per combination of factors.

    Weights start at 1. Each pass goes through the factors in order and scales each level's weighted
    `size` to its `goal`; weights that sum to 0 stay 0. Null is treated as its own level.

    The cells are materialized once. A weight is the product of one multiplier per factor, and each
    step writes only one factor's multipliers. Iteration stops early once the weights converge.
    """
    cells, multipliers = materialize(cells), {}
    multiplier = F.zeroifnull(
        F.try_divide(F.sum(goal), F.sum(F.col("weight") * F.col(size)))
    ).alias("_multiplier")
    for _ in range(passes):
        previous_weights = _with_weights(cells, multipliers, "_before")
        for factor in factors:
            multipliers.pop(factor, None)
            multipliers[factor] = materialize(
                _with_weights(cells, multipliers).groupBy(factor).agg(multiplier)
            )
        if (
            _with_weights(previous_weights, multipliers)
            .filter(f"abs(weight - _before) > {CONVERGENCE_TOLERANCE} * weight")
            .isEmpty()
        ):
            break
    return _with_weights(cells, multipliers)
