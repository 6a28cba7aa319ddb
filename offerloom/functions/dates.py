"""Date and time expressions, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def as_date(day: date | str) -> date:
    return date.fromisoformat(day) if isinstance(day, str) else day


def date_literal(day: date | str) -> Column:
    return F.expr(f"DATE '{as_date(day).isoformat()}'")


def timestamp_literal(timestamp: datetime | date | str) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as the start of that day."""
    return F.expr(f"TIMESTAMP_NTZ '{datetime.fromisoformat(str(timestamp))}'")


@dataclass(frozen=True)
class Period:
    """An inclusive date range. The bounds may be dates or yyyy-MM-dd strings."""

    start: date
    end: date

    def __post_init__(self):
        object.__setattr__(self, "start", as_date(self.start))
        object.__setattr__(self, "end", as_date(self.end))
        if self.end < self.start:
            raise ValueError(
                f"the end date {self.end} precedes the start date {self.start}"
            )

    @classmethod
    def of_months(cls, day: date, offset: int, months: int) -> Period:
        """Return a period of `months` full calendar months, starting `offset` months after the month of `day`."""
        return cls(
            add_months(day, offset),
            add_months(day, offset + months) - timedelta(days=1),
        )

    @classmethod
    def covering(cls, periods: Collection[Period]) -> Period:
        return cls(
            min(period.start for period in periods),
            max(period.end for period in periods),
        )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def months(self) -> list[tuple[int, int]]:
        """The (year, month) of every calendar month that overlaps the period."""
        first, last = (day.year * 12 + day.month - 1 for day in (self.start, self.end))
        return [(index // 12, index % 12 + 1) for index in range(first, last + 1)]

    def has_day(self, column: str) -> Column:
        return F.col(column).between(date_literal(self.start), date_literal(self.end))

    def has_time(self, column: str) -> Column:
        """Check whether a timestamp falls within the period, including the entire end date."""
        ts = F.col(column)
        return (ts >= timestamp_literal(self.start)) & (
            ts < timestamp_literal(self.end + timedelta(days=1))
        )

    def days_before(self, days: int) -> Period:
        return Period(self.start - timedelta(days=days), self.start - timedelta(days=1))

    def days_after(self, days: int) -> Period:
        return Period(self.end + timedelta(days=1), self.end + timedelta(days=days))


def add_months(day: date, months: int) -> date:
    """Add `months` to `day` and return the first day of the resulting month."""
    index = day.year * 12 + day.month - 1 + months
    return date(index // 12, index % 12 + 1, 1)


def month_label(day: date) -> str:
    """Return the locale-independent month label used in the score tables, such as '2022Nov'."""
    return f"{day.year}{MONTH_NAMES[day.month - 1]}"


def cast_to_date(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("date")


def epoch_day(column: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(cast_to_date(column))


def month_number(column: Column | str) -> Column:
    """Return the year and month as a YYYYMM integer, which is a cheaper grouping key than a string."""
    return F.year(column) * 100 + F.month(column)


def format_month_number(year_month: Column | str) -> Column:
    """Format a `month_number` as a zero-padded six-character string."""
    return F.lpad(
        (F.col(year_month) if isinstance(year_month, str) else year_month).cast(
            "string"
        ),
        6,
        "0",
    )


def month_key(column: Column | str) -> Column:
    """Return the year and month as a YYYYMM string."""
    return format_month_number(month_number(column))


def months_since(column: str, day: date) -> Column:
    """Return the number of calendar months from `day` to the column's date, ignoring the day of the month."""
    return F.year(column) * 12 + F.month(column) - (day.year * 12 + day.month)


def parse_date_strict(column: str) -> Column:
    """Parse a string strictly as yyyy-MM-dd, returning null for any other format or an invalid date."""
    text = F.col(column)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two local timestamps."""
    return (end - start).cast("bigint")
