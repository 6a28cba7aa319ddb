"""Exact arithmetic on monetary amounts. Sums use decimals, so they do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerloom.functions.rules import Condition, to_condition
from offerloom.sources.schemas import MONEY_TOTAL


def coalesce_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def sum_where(condition: Condition, amount: str = "crm_amt_net") -> Column:
    """Sum `amount` over the rows matching the condition, returning 0 if none match."""
    return coalesce_zero(F.sum(F.when(to_condition(condition), F.col(amount))))


def safe_average(total: Column | str, count: Column | str) -> Column:
    """Return `total / count` rounded half-up to the cent, or 0 if `count` is zero or null."""
    return coalesce_zero(F.round(F.try_divide(total, count), 2))


def ceil_to_multiple(amount: Column, step: int) -> Column:
    """Round the amount up to the nearest multiple of `step`."""
    return F.ceil(amount / step).cast("bigint") * step
