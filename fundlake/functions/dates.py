"""Date parsing and calendar attributes."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Strictly parse ``text`` as yyyy-MM-dd or one of ``other_formats``; null if none match."""
    return F.coalesce(
        *(parse_exact_date(text, fmt) for fmt in (ISO_DATE, *other_formats))
    )


def parse_exact_date(text: Column, fmt: str) -> Column:
    """Parse ``text`` as a date in years 1 to 9999; null unless it matches ``fmt`` exactly."""
    if fmt == ISO_DATE:
        return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
    parsed = F.try_to_date(text, fmt)
    return F.when(
        F.year(parsed).between(1, 9999) & (F.date_format(parsed, fmt) == text), parsed
    )


def date_literal(day: date | None) -> Column:
    """Build a date literal. Plain ``lit`` fails on years before 1000, which typos can produce."""
    return F.lit(day and day.isoformat()).cast("date")


def date_key(day: Column) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return F.year(day).cast("long") * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def date_parts(day: Column) -> dict[str, Column]:
    """Return day-of-month, month, quarter and year columns, keyed by name."""
    return {
        "day": F.dayofmonth(day),
        "month": F.month(day),
        "quarter": F.quarter(day),
        "year": F.year(day),
    }


def month_name(day: Column) -> Column:
    """Return the full English name of the month."""
    return F.date_format(day, "MMMM")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def in_months(day: str, months: Collection[date | str]) -> Column:
    """Return whether ``day`` falls in one of ``months``, given as month start dates.

    Consecutive months are merged into one date range, which allows Parquet predicate pushdown.
    """
    month_starts = enumerate(
        sorted({date.fromisoformat(str(month)) for month in months})
    )
    runs = groupby(
        month_starts, key=lambda item: item[1].year * 12 + item[1].month - item[0]
    )
    literal_runs = ([date_literal(month) for _, month in run] for _, run in runs)
    predicates = (
        F.col(day).between(run[0], F.last_day(run[-1])) for run in literal_runs
    )
    return reduce(operator.or_, predicates, F.lit(False))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week."""
    return F.trunc(day, "week")


def is_weekday(day: Column | str) -> Column:
    """Return whether the date falls on Monday through Friday."""
    return F.weekday(day) < 5
