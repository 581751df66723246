"""Money-weighted returns, which account for the timing of investor cash flows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.analytics.history import get_latest_daily_reports, fund_window
from fundlake.schemas import REPORT_DATE, FUND, NET_ASSETS, NET_FLOW

MIN_DAYS = 30
MIN_GROWTH, MAX_GROWTH = 0.01, 100.0

_PRECISION = 1e-13


def compute_money_weighted_growth(facts: DataFrame) -> DataFrame:
    """Compute the factor that compounds each fund's opening assets and flows to its closing assets.

    Each cash flow compounds over the remaining fraction of the period. ``growth`` is the smallest
    such factor. It is null unless a factor of 0.01 gives less than the closing assets and 100
    gives more.
    """
    positive_assets_date = F.when(F.col(NET_ASSETS) > 0, F.col(REPORT_DATE))
    reports = get_latest_daily_reports(facts, NET_ASSETS, NET_FLOW).withColumns(
        {
            "start_date": F.min(positive_assets_date).over(fund_window()),
            "end_date": F.max(positive_assets_date).over(fund_window()),
        }
    )
    report_date = F.col(REPORT_DATE)
    start = F.col("start_date")
    end = F.col("end_date")
    # Treat the opening assets as a deposit and the closing assets as a withdrawal.
    amount = (
        F.when(report_date == start, F.col(NET_ASSETS))
        .when(report_date == end, F.zeroifnull(NET_FLOW) - F.col(NET_ASSETS))
        .otherwise(F.col(NET_FLOW))
    )
    cash_flow = F.struct(
        (F.datediff(end, report_date) / F.datediff(end, start)).alias("weight"),
        amount.cast("double").alias("amount"),
    )
    cash_flows = (
        reports.where(
            report_date.between(start, end)
            & (F.datediff(end, start) >= MIN_DAYS)
            & (amount != 0)
        )
        .groupBy(FUND, "start_date", "end_date")
        .agg(F.sort_array(F.collect_list(cash_flow)).alias("payments"))
    )
    growth = F.pandas_udf(_solve_growth_factors, "double")(
        "payments.amount", "payments.weight"
    )
    return cash_flows.select(FUND, "start_date", "end_date", growth.alias("growth"))


def _solve_growth_factors(amounts: pd.Series, weights: pd.Series) -> pd.Series:
    """Find the smallest root x of sum(amount * x ** weight) = 0, vectorized across funds.

    In t = ln x, compounded deposits and withdrawals are both convex. The chord of the deposits minus
    the tangent of the withdrawals is therefore an upper bound on the balance, so stepping to the
    zero of that line never skips a root.
    """
    fund_idx = np.repeat(np.arange(len(amounts)), amounts.map(len))
    amount, weight = np.concatenate(amounts.to_list()), np.concatenate(
        weights.to_list()
    )

    def sum_by_fund(terms: np.ndarray) -> np.ndarray:
        return np.bincount(fund_idx, terms, len(amounts))

    balance_at_min, balance_at_max = (
        sum_by_fund(amount * x**weight) for x in (MIN_GROWTH, MAX_GROWTH)
    )
    is_bracketed = (balance_at_min < 0) & (balance_at_max > 0)
    t = np.full(len(amounts), math.log(MIN_GROWTH))
    max_step, is_active = np.ones(len(amounts)), is_bracketed
    while is_active.any():
        fund_idx, amount, weight = (
            values[is_active[fund_idx]] for values in (fund_idx, amount, weight)
        )
        future_value = amount * np.exp(weight * t[fund_idx])
        rate = np.where(
            amount > 0,
            np.expm1(weight * max_step[fund_idx]) / max_step[fund_idx],
            weight,
        )
        shortfall = np.maximum(-sum_by_fund(future_value), 0)
        slope = sum_by_fund(future_value * rate)
        crosses_zero = slope * max_step > shortfall
        step = np.divide(shortfall, slope, out=max_step.copy(), where=crosses_zero) * (
            shortfall > 0
        )
        t += step
        max_step, is_active = np.minimum(2 * step, 2), step > _PRECISION
    return pd.Series(np.exp(t)).where(is_bracketed)
