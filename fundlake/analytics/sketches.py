"""Approximate distinct counts, quantiles and heavy hitters using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.analytics.history import (
    DAILY_RETURN,
    get_daily_quotes,
    compute_daily_returns,
    with_fund_class,
)
from fundlake.functions.dates import month_start
from fundlake.functions.text import clean_key
from fundlake.operators.columns import filter_valid_key
from fundlake.schemas import FUND_CLASS, REPORT_DATE, FUND

# 2**14 hashes per sketch: exact below that many funds, with about 1% error above it.
LOG_SKETCH_SIZE = 14
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Counters per frequent-items sketch. Count error is at most 3.5 * total rows / MAX_TRACKED_KEYS.
MAX_TRACKED_KEYS = 3_000
MERGE_GROUPS = 256


def build_daily_fund_sketches(facts: DataFrame) -> DataFrame:
    """Return the exact ``n_rows`` and a theta ``sketch`` of the reporting funds for each date.

    A theta sketch keeps the smallest hashes, so it is unaffected by duplicates and row order.
    """
    return facts.groupBy(REPORT_DATE).agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg(F.xxhash64(FUND), LOG_SKETCH_SIZE).alias("sketch"),
    )


def estimate_reporting_funds(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to row and estimated fund counts by day, month, quarter and overall."""
    period_starts = {
        "day": F.col(REPORT_DATE),
        "month": month_start(REPORT_DATE),
        "quarter": F.trunc(REPORT_DATE, "quarter"),
        "all": F.lit(None).cast("date"),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        sketches.columns, list(period_starts), "grain", "start"
    )
    merged = periods.groupBy("grain", "start").agg(
        F.coalesce("start", F.min(REPORT_DATE)).alias("period_start"),
        F.sum("n_rows").alias("n_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", LOG_SKETCH_SIZE)).alias(
            "approx_funds"
        ),
    )
    return merged.drop("start")


def estimate_return_quantiles(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Estimate daily return quantiles per fund class and month, including outliers."""
    estimates = F.percentile_approx(
        DAILY_RETURN, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_fund_class(compute_daily_returns(get_daily_quotes(facts)), funds)
        .groupBy(FUND_CLASS, month_start(REPORT_DATE).alias("month_start"))
        .agg(
            F.count("*").alias("n_returns"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(raw_daily: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find funds that account for at least ``min_share`` of the raw rows with a valid key.

    Funds with less than half that share are never reported. Tasks emit a fixed-size sketch instead
    of a count per fund, and the sketches are merged in two stages.
    """
    if min_share < 14 / MAX_TRACKED_KEYS:
        raise ValueError(
            f"{MAX_TRACKED_KEYS} counters cannot tell a share of {min_share} from half of it"
        )
    keys = raw_daily.select(
        clean_key(F.col(FUND)).alias(FUND),
        F.pmod(F.spark_partition_id(), MERGE_GROUPS).alias("group"),
    )
    sketches = keys.groupBy("group").agg(
        F.count(FUND).alias("n_rows"),
        F.expr(f"approx_top_k_accumulate({FUND}, {MAX_TRACKED_KEYS})").alias("sketch"),
    )
    merge_expr = f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS})"
    # Group by a constant: a global aggregate also runs on empty partitions, where merging fails.
    top_k = sketches.groupBy(F.lit("all")).agg(
        F.sum("n_rows").alias("n_total"),
        F.expr(f"approx_top_k_estimate({merge_expr}, {round(2 / min_share)})").alias(
            "top"
        ),
    )
    approx_counts = top_k.select(F.inline("top").alias(FUND, "approx_rows"), "n_total")
    heavy_hitters = approx_counts.where(
        F.col("approx_rows") >= 0.75 * min_share * F.col("n_total")
    )
    return filter_valid_key(heavy_hitters, FUND)
