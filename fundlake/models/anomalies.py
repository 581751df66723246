"""Anomaly detection for daily fund reports.

Each report is described by a few signals that are independent of fund size. The baseline is
estimated from the reports themselves: each signal's centre and spread per class, using quantiles
that are robust to outliers, and the covariance between signals.

Changes are measured against both the previous report and the rolling median centred on it, and the
smaller change is used. This avoids flagging a valid report that follows a faulty one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.analytics.history import (
    preceding_window,
    fund_date_window,
    with_fund_class,
)
from fundlake.models.training import clip
from fundlake.operators.columns import union_all
from fundlake.operators.joins import lookup_join
from fundlake.operators.ordering import rank_descending
from fundlake.schemas import (
    FUND_CLASS,
    REPORT_DATE,
    FUND,
    SHAREHOLDER_COUNT,
    INFLOW,
    MEASURES,
    NET_ASSETS,
    NET_FLOW,
    PORTFOLIO_VALUE,
    SHARE_PRICE,
    REDEMPTIONS,
    REPORT_ID,
)
from fundlake.session import materialize

# Lower bound on each signal's spread, because some signals are constant across valid reports.
MIN_SPREADS = {
    "quote_jump": 0.001,
    "unexplained_assets": 0.005,
    "large_flow": 0.005,
    "holders_jump": 0.02,
    "portfolio_gap": 0.005,
    "flow_mismatch": 0.001,
    "missing_measures": 0.1,
    "impossible_values": 0.001,
}
SIGNALS = tuple(MIN_SPREADS)
REVIEW_THRESHOLD = 8.0

_LEVEL_COLUMNS = (SHARE_PRICE, NET_ASSETS, SHAREHOLDER_COUNT)
# The rolling median covers the previous reporting date and this many dates on either side of it.
_NEIGHBOURS = 2
_QUANTILES = {"low": 0.01, "centre": 0.5, "high": 0.99}
# A normal distribution has this many standard deviations between the low and the high quantile.
_QUANTILE_RANGE_STDDEVS = 4.65
_INLIER_MAX_DEVIATIONS = 3.0
_BINS_PER_LOG_UNIT = 16


def rank_anomalies(scores: DataFrame, min_score: float = REVIEW_THRESHOLD) -> DataFrame:
    """Add ``review_rank`` to the output of :func:`score_reports`.

    The highest score has rank 1. The rank is null for scores below ``min_score``.
    """
    materialized = materialize(scores, "scores")
    is_anomaly = F.col("score") >= min_score
    ranked = rank_descending(materialized.where(is_anomaly), [], "score", "review_rank")
    return union_all([ranked, materialized.where(~is_anomaly)])


def score_reports(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Return each report's anomaly ``score`` and its strongest signal as ``main_signal``.

    The score is a Mahalanobis distance: about 2 for a typical report.
    """
    signals = materialize(with_fund_class(_compute_signals(facts), funds), "signals")

    def standardize(name: str) -> Column:
        stats = F.col(f"norms.{name}")
        return F.zeroifnull((F.col(name) - stats["centre"]) / stats["spread"])

    signals_with_stats = signals.join(
        materialize(_compute_class_stats(signals), "norms"), FUND_CLASS
    )
    z_scores = signals_with_stats.withColumns(
        {name: standardize(name) for name in SIGNALS}
    )
    whitened = [
        sum(
            float(weight) * F.col(name)
            for weight, name in zip(weights, SIGNALS)
            if weight
        )
        for weights in _compute_whitening_matrix(z_scores)
    ]
    magnitudes = [F.struct(F.abs(name), F.lit(name).alias("name")) for name in SIGNALS]
    return z_scores.select(
        REPORT_ID,
        FUND,
        REPORT_DATE,
        FUND_CLASS,
        F.sqrt(sum(component**2 for component in whitened)).alias("score"),
        F.greatest(*magnitudes)["name"].alias("main_signal"),
    )


def _compute_signals(facts: DataFrame) -> DataFrame:
    """Compute each report's signals in units of their minimum spread; null where undefined."""
    non_negative_cols = (PORTFOLIO_VALUE, *_LEVEL_COLUMNS, INFLOW, REDEMPTIONS)
    positive_cols = (PORTFOLIO_VALUE, *_LEVEL_COLUMNS)
    missing_flags = [
        F.zeroifnull(name) == 0 if name in positive_cols else F.isnull(name)
        for name in MEASURES
    ]
    cleaned_facts = (
        facts.withColumns({name: F.col(name).cast("double") for name in MEASURES})
        .withColumn("n_missing", sum(flag.cast("double") for flag in missing_flags))
        .withColumn(
            "n_negative",
            sum((F.zeroifnull(name) < 0).cast("double") for name in non_negative_cols),
        )
        .withColumns(
            {name: F.when(F.col(name) > 0, F.col(name)) for name in positive_cols}
        )
    )
    assets, flow = F.col(NET_ASSETS), F.col(NET_FLOW)

    def clamp_to_range(value: Column, reference: str, name: str) -> Column:
        low, high = (F.col(f"{reference}_{bound}_{name}") for bound in ("low", "high"))
        return F.when(low.isNotNull(), F.least(F.greatest(value, low), high))

    def compute_growth(reference: str, name: str) -> Column:
        return F.col(name) / clamp_to_range(F.col(name), reference, name)

    def compute_asset_residual(reference: str) -> Column:
        price_ratio = compute_growth(reference, SHARE_PRICE)
        expected = (
            clamp_to_range((assets - flow) / price_ratio, reference, NET_ASSETS)
            * price_ratio
            + flow
        )
        return F.try_divide(assets - expected, F.greatest(fund_size, expected))

    def select_smaller_change(signal_fn: Callable[[str], Column]) -> Column:
        vs_previous = signal_fn("previous")
        vs_median = signal_fn("usual")
        return F.when(F.abs(vs_previous) < F.abs(vs_median), vs_previous).otherwise(
            F.coalesce(vs_median, vs_previous)
        )

    reference_assets = (
        clamp_to_range(assets, reference, NET_ASSETS)
        for reference in ("previous", "usual")
    )
    fund_size = F.greatest(assets, *reference_assets)
    signals = {
        "quote_jump": select_smaller_change(
            lambda reference: F.log(compute_growth(reference, SHARE_PRICE))
        ),
        "unexplained_assets": select_smaller_change(compute_asset_residual),
        "large_flow": flow / fund_size,
        "holders_jump": select_smaller_change(
            lambda reference: F.log(compute_growth(reference, SHAREHOLDER_COUNT))
        ),
        "portfolio_gap": F.log(F.col(PORTFOLIO_VALUE) / assets),
        "flow_mismatch": (flow - F.col(INFLOW) + F.col(REDEMPTIONS)) / fund_size,
        "missing_measures": F.col("n_missing"),
        "impossible_values": F.col("n_negative"),
    }
    scaled = [
        (signals[name] / min_spread).alias(name)
        for name, min_spread in MIN_SPREADS.items()
    ]
    return lookup_join(
        cleaned_facts, _compute_reference_ranges(cleaned_facts), [FUND, REPORT_DATE]
    ).select(REPORT_ID, FUND, REPORT_DATE, *scaled)


def _compute_reference_ranges(cleaned_facts: DataFrame) -> DataFrame:
    """Compute each level's ``previous`` and ``usual`` (rolling median) range per fund and date.

    Most funds file one report a day, so their ranges are single values. An umbrella fund's ranges
    span its subclasses, which are aggregated to one row per date before any window function runs.
    """
    range_aggs = {
        f"{bound}_{name}": agg_fn(name)
        for name in _LEVEL_COLUMNS
        for bound, agg_fn in (("low", F.min), ("high", F.max))
    }
    daily_ranges = cleaned_facts.groupBy(FUND, REPORT_DATE).agg(
        *(expr.alias(name) for name, expr in range_aggs.items())
    )
    offsets = range(-1 - _NEIGHBOURS, _NEIGHBOURS + 1)
    columns = {}
    for name in range_aggs:
        columns[f"previous_{name}"] = F.last(name, ignorenulls=True).over(
            preceding_window()
        )
        oldest, *others, fallback = (
            F.lead(name, offset).over(fund_date_window()) for offset in offsets
        )
        # At the start of a series, use one extra later date to make up for the missing history.
        window_values = F.array(F.coalesce(oldest, fallback), *others)
        columns[f"usual_{name}"] = F.sort_array(F.array_compact(window_values))
    medians = {
        name: F.get(name, F.shiftright(F.size(name), 1))
        for name in columns
        if "usual" in name
    }
    return (
        daily_ranges.withColumns(columns)
        .withColumns(medians)
        .select(FUND, REPORT_DATE, *columns)
    )


def _compute_class_stats(signals: DataFrame) -> DataFrame:
    """Compute each signal's ``centre`` and ``spread`` per fund class, as a ``norms`` struct.

    Quantiles are estimated from histograms whose bins widen with the distance from zero. Counting
    is far cheaper than a quantile sketch, and does not depend on row order.
    """
    bins = {name: F.rint(F.asinh(name) * _BINS_PER_LOG_UNIT) for name in SIGNALS}
    binned = signals.withColumns(bins).unpivot(
        FUND_CLASS, list(SIGNALS), "signal", "bin"
    )
    counts = binned.groupBy(FUND_CLASS, "signal", "bin").agg(F.count("bin").alias("n"))
    histogram_window = Window.partitionBy(FUND_CLASS, "signal")
    cumulative_count = F.sum("n").over(histogram_window.orderBy("bin"))
    cdf = counts.withColumn(
        "share", F.try_divide(cumulative_count, F.sum("n").over(histogram_window))
    )
    bin_value = F.sinh(F.col("bin") / _BINS_PER_LOG_UNIT)
    quantiles = cdf.groupBy(FUND_CLASS, "signal").agg(
        *(
            F.min(F.when(F.col("share") >= q, bin_value)).alias(name)
            for name, q in _QUANTILES.items()
        )
    )
    spread = F.greatest(
        (F.col("high") - F.col("low")) / _QUANTILE_RANGE_STDDEVS, F.lit(1.0)
    )
    stats = F.struct("centre", spread.alias("spread"))
    stats_by_signal = [
        F.max(F.when(F.col("signal") == name, stats)).alias(name) for name in SIGNALS
    ]
    return quantiles.groupBy(FUND_CLASS).agg(F.struct(*stats_by_signal).alias("norms"))


def _compute_whitening_matrix(z_scores: DataFrame) -> np.ndarray:
    """Compute the matrix that decorrelates the signals of typical reports."""
    clipped = [
        clip(F.col(name), _INLIER_MAX_DEVIATIONS).alias(name) for name in SIGNALS
    ]
    lower_triangle = np.tril_indices(len(SIGNALS))
    products = [
        F.col(SIGNALS[row]) * F.col(SIGNALS[column])
        for row, column in zip(*lower_triangle)
    ]
    n_rows, *sums = (
        z_scores.select(*clipped).agg(F.count("*"), *map(F.sum, products)).first()
    )

    covariance = np.zeros((len(SIGNALS), len(SIGNALS)))
    if n_rows:
        covariance[lower_triangle] = np.array(sums) / n_rows
    # Floor variances at 1: signals are already scaled by a spread that may exceed the observed one.
    np.fill_diagonal(covariance, np.maximum(covariance.diagonal(), 1) + 0.01)
    return np.tril(np.linalg.inv(np.linalg.cholesky(covariance)))
