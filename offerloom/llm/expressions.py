"""Column expressions shared by the corpus operators. All of them run inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def assign_fold(column: str, num_folds: int) -> Column:
    """Assign an ID to a fold using the CRC-32 of its string form, modulo `num_folds`."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % num_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of an array, such as its prefix sums, using an associative `combine`.

    Appending to an array copies it, so a plain fold would be quadratic. Doubling the stride takes log n passes.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    strides = F.lit([2**power for power in range(31)])
    return let(
        values,
        lambda array: F.aggregate(
            F.filter(strides, lambda s: s < F.size(array)), array, scan_step
        ),
    )
