"""Ordered business rules as column expressions.

A condition is a Column or a Spark SQL expression. A null result is treated as false.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

Condition = Column | str


class Rule(NamedTuple):
    """A label and the condition a row must match to be assigned it."""

    label: Any
    when: Condition


def to_condition(condition: Condition) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


def is_true(condition: Condition) -> Column:
    """Evaluate the condition with null treated as false, so the result is safe to negate."""
    return to_condition(condition).eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions, F.lit(False))


def first_match(
    rules: Iterable[tuple[Any, Condition]], otherwise: Any = None
) -> Column:
    """Return the label of the first matching rule. Labels may be literals or Columns."""
    case_expr = None
    for label, condition in rules:
        case_expr = (F if case_expr is None else case_expr).when(
            to_condition(condition), label
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def translate(column: str, mapping: Mapping[Any, Any], otherwise: Any = None) -> Column:
    """Look up a column's value in a small mapping using a CASE expression."""
    value = F.col(column)
    return first_match(
        ((label, value == key) for key, label in mapping.items()), otherwise
    )


def flag(condition: Condition) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return is_true(condition).cast("int")


def yes_no_flag(condition: Condition) -> Column:
    """Return 'Y' if the condition is true, otherwise 'N'."""
    return F.when(to_condition(condition), "Y").otherwise("N")


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each Column or SQL expression with its keyword name, for use in `select` and `agg`."""
    return [to_condition(column).alias(name) for name, column in columns.items()]
