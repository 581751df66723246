"""Daily time series and window helpers shared by the analytics modules.

The facts are first deduplicated to one row per fund and date. This aggregation removes skew from
hot keys: no fund is left with more rows than there are calendar days, so per-fund windows and
arrays stay bounded however large or skewed the fact table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundlake.operators.dedup import keep_last
from fundlake.operators.joins import get_latest_current_versions
from fundlake.schemas import (
    FUND_CLASS,
    REPORT_DATE,
    FUND,
    NOT_INFORMED,
    SHARE_PRICE,
    REPORT_ID,
    VERSION_ID,
)

DAILY_RETURN = "daily_return"
TRADING_DAYS = 252


def fund_window() -> WindowSpec:
    """Return a window partitioned by fund."""
    return Window.partitionBy(FUND)


def fund_date_window() -> WindowSpec:
    """Return a window partitioned by fund and ordered by report date."""
    return fund_window().orderBy(REPORT_DATE)


def cumulative_window() -> WindowSpec:
    """Return a window over a fund's daily rows up to and including the current row."""
    return fund_date_window().rowsBetween(Window.unboundedPreceding, 0)


def preceding_window() -> WindowSpec:
    """Return a window over a fund's daily rows before the current row."""
    return fund_date_window().rowsBetween(Window.unboundedPreceding, -1)


def get_adjacent_month_value(col_name: str, offset: int) -> Column:
    """Return a column's value in the previous (-1) or next (1) month, or null if that month is missing.

    Expects one row per fund and ``month_start``.
    """
    month_window = fund_window().orderBy("month_start")
    offset_month = F.lead("month_start", offset).over(month_window)
    is_adjacent = offset_month == F.add_months("month_start", offset)
    return F.when(is_adjacent, F.lead(col_name, offset).over(month_window))


def get_latest_daily_reports(facts: DataFrame, *measures: str) -> DataFrame:
    """Return the given ``measures`` from the most recently loaded report per fund and date."""
    projected = facts.select(FUND, REPORT_DATE, REPORT_ID, *measures)
    return keep_last(projected, [FUND, REPORT_DATE], [REPORT_ID])


def get_daily_quotes(facts: DataFrame, *measures: str) -> DataFrame:
    """Return the rows of :func:`get_latest_daily_reports` that have a positive quote."""
    return get_latest_daily_reports(facts, SHARE_PRICE, *measures).where(
        F.col(SHARE_PRICE) > 0
    )


def compute_daily_returns(quotes: DataFrame) -> DataFrame:
    """Add the return since the previous quote, regardless of gaps, and drop each fund's first quote."""
    with_previous = quotes.withColumn(
        "previous_quote", F.lag(SHARE_PRICE).over(fund_date_window())
    )
    daily_return = (
        F.col(SHARE_PRICE).cast("double") / F.col("previous_quote").cast("double") - 1
    )
    return with_previous.where(F.col("previous_quote").isNotNull()).withColumn(
        DAILY_RETURN, daily_return
    )


def compute_plausible_returns(quotes: DataFrame) -> DataFrame:
    """Compute daily returns, dropping moves over 50%, which are nearly always misplaced decimals."""
    previous_quote = F.col("previous_quote")
    return compute_daily_returns(quotes).where(
        F.abs(F.col(SHARE_PRICE) - previous_quote) * 2 <= previous_quote
    )


def get_current_funds(funds: DataFrame, *attributes: str) -> DataFrame:
    """Return the given ``attributes`` from each fund's latest current version."""
    projected = funds.select(FUND, VERSION_ID, "is_current", *attributes)
    return get_latest_current_versions(projected, FUND, VERSION_ID).select(
        FUND, *attributes
    )


def with_fund_class(df: DataFrame, funds: DataFrame) -> DataFrame:
    """Add each fund's current class, defaulting to ``NOT_INFORMED``."""
    return df.join(get_current_funds(funds, FUND_CLASS), FUND, "left").na.fill(
        {FUND_CLASS: NOT_INFORMED}
    )
