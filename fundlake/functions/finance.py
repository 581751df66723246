"""Row-level flows, returns and drawdowns in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.types import DecimalType

from fundlake.functions.numbers import rounded_ratio

RETURN_PCT = DecimalType(28, 4)
DRAWDOWN_PCT = DecimalType(28, 2)
# A decline between positive quotes never exceeds 100%.
FALL_PCT = DecimalType(5, 2)


def net_flow(inflow: Column, redemptions: Column) -> Column:
    """Return inflow minus redemptions."""
    return inflow - redemptions


def percent_of(value: Column, base: Column, result: DecimalType) -> Column:
    """Return ``value`` as a percentage of ``base``; null if ``base`` is zero."""
    return rounded_ratio(value, base, result, times=100)


def return_pct(quote: Column, prior_quote: Column) -> Column:
    """Return the percent change from ``prior_quote`` to 4 decimals; null if that quote is zero."""
    return percent_of(quote - prior_quote, prior_quote, RETURN_PCT)


def drawdown_pct(
    quote: Column, peak: Column, result: DecimalType = DRAWDOWN_PCT
) -> Column:
    """Return the percent change from ``peak`` to 2 decimals; null if the peak is zero."""
    return percent_of(quote - peak, peak, result)
