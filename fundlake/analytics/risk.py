"""Per-fund volatility, risk metrics and quote outlier detection."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.analytics.history import (
    DAILY_RETURN,
    TRADING_DAYS,
    preceding_window,
    fund_date_window,
    get_daily_quotes,
    compute_plausible_returns,
    compute_daily_returns,
    fund_window,
)
from fundlake.functions.numbers import has_multiple_values
from fundlake.schemas import REPORT_DATE, FUND, SHARE_PRICE

ROLLING_WINDOW_SIZE = 21
DECAY = 0.94
MIN_RETURNS = 20
TAIL_DIVISOR = 20
OUTLIER_THRESHOLD = 10
# Chi-squared critical value for one degree of freedom at the 5% significance level.
CHI2_CRITICAL_VALUE = 3.841

# Small enough that DECAY ** _DECAY_BLOCK_SIZE stays well clear of double underflow.
_DECAY_BLOCK_SIZE = 4096


def rolling_volatility(facts: DataFrame) -> DataFrame:
    """Compute annualised rolling (last 21 returns) and EWMA volatility for each daily return."""
    rolling_window = fund_date_window().rowsBetween(1 - ROLLING_WINDOW_SIZE, 0)
    numbered_returns = compute_plausible_returns(get_daily_quotes(facts)).withColumns(
        {
            "nth": F.row_number().over(fund_date_window()),
            "deviation": F.stddev_samp(DAILY_RETURN).over(rolling_window),
        }
    )
    annual_factor = math.sqrt(TRADING_DAYS)
    return _with_ewma_variance(numbered_returns).select(
        FUND,
        REPORT_DATE,
        DAILY_RETURN,
        F.when(
            F.col("nth") >= ROLLING_WINDOW_SIZE, F.col("deviation") * annual_factor
        ).alias("volatility_21"),
        (F.sqrt("variance") * annual_factor).alias("weighted_volatility"),
    )


def _with_ewma_variance(numbered_returns: DataFrame) -> DataFrame:
    """Add ``variance = DECAY * previous variance + (1 - DECAY) * return ** 2``.

    The recurrence unrolls to a running sum of weighted squared returns divided by their decay
    factors, multiplied by the current decay factor. To avoid underflow, the exponent resets for
    each block of rows and the previous block's last value is carried over. Earlier blocks are
    ignored because their weight is below 1e-100.
    """
    block_offset = (F.col("nth") - 1) % _DECAY_BLOCK_SIZE
    block_start = F.col("nth") - block_offset
    weighted_square = F.col(DAILY_RETURN) ** 2 * F.when(
        F.col("nth") == 1, 1.0
    ).otherwise(1 - DECAY)
    block_window = Window.partitionBy(FUND, block_start).orderBy(REPORT_DATE)
    decay = F.pow(F.lit(DECAY), block_offset)
    block_sums = numbered_returns.withColumn(
        "own", F.sum(weighted_square / decay).over(block_window) * decay
    )
    block_end_variance = F.when(block_offset == _DECAY_BLOCK_SIZE - 1, F.col("own"))
    carryover = F.zeroifnull(
        F.last(block_end_variance, ignorenulls=True).over(preceding_window())
    )
    return block_sums.withColumn("variance", F.col("own") + carryover * decay * DECAY)


def compute_risk_profiles(facts: DataFrame) -> DataFrame:
    """Compute each fund's annualised return and volatility, and 95% VaR and expected shortfall."""
    ranked_returns = compute_plausible_returns(get_daily_quotes(facts)).withColumns(
        {
            "rank": F.row_number().over(fund_window().orderBy(DAILY_RETURN)),
            "tail_size": F.ceil(F.count("*").over(fund_window()) / TAIL_DIVISOR),
        }
    )
    tail_return = F.when(F.col("rank") <= F.col("tail_size"), F.col(DAILY_RETURN))
    annual_return = F.avg(DAILY_RETURN) * TRADING_DAYS
    annual_vol = F.stddev_samp(DAILY_RETURN) * math.sqrt(TRADING_DAYS)
    profiles = ranked_returns.groupBy(FUND).agg(
        F.count("*").alias("n_returns"),
        annual_return.alias("annual_return"),
        annual_vol.alias("annual_volatility"),
        F.when(
            has_multiple_values(DAILY_RETURN), F.try_divide(annual_return, annual_vol)
        ).alias("reward_to_risk"),
        F.max(tail_return).alias("value_at_risk"),
        F.least(F.avg(tail_return), F.max(tail_return)).alias("expected_shortfall"),
    )
    return profiles.where(F.col("n_returns") >= MIN_RETURNS)


def backtest_value_at_risk(
    facts: DataFrame, tail_probability: float = 1 / TAIL_DIVISOR
) -> DataFrame:
    """Test whether each fund's value at risk (VaR) breach rate matches ``tail_probability``.

    Each day's VaR is the normal quantile scaled by the previous day's EWMA volatility; the first
    21 returns are a warm-up period. Kupiec's likelihood ratio test compares observed and expected
    breach counts, giving a ``verdict`` on the risk of 'understated', 'overstated' or 'sound'.
    """
    daily_quantile = NormalDist().inv_cdf(tail_probability) / math.sqrt(TRADING_DAYS)
    value_at_risk = daily_quantile * F.lag("weighted_volatility").over(
        fund_date_window()
    )
    breach_counts = (
        rolling_volatility(facts)
        .withColumns(
            {
                "nth": F.row_number().over(fund_date_window()),
                "breach": F.col(DAILY_RETURN) < value_at_risk,
            }
        )
        .where(F.col("nth") > ROLLING_WINDOW_SIZE)
        .groupBy(FUND)
        .agg(F.count("*").alias("n_days"), F.count_if("breach").alias("n_breaches"))
    )

    def log_ratio_term(observed: Column, expected: Column) -> Column:
        return F.zeroifnull(observed * F.log(observed / expected))

    n_days = F.col("n_days")
    n_breaches = F.col("n_breaches")
    n_expected = n_days * tail_probability
    ratio = 2 * (
        log_ratio_term(n_breaches, n_expected)
        + log_ratio_term(n_days - n_breaches, n_days - n_expected)
    )
    verdict = (
        F.when(ratio <= CHI2_CRITICAL_VALUE, "sound")
        .when(n_breaches > n_expected, "understated")
        .otherwise("overstated")
    )
    return breach_counts.withColumns(
        {"n_expected": n_expected, "likelihood_ratio": ratio, "verdict": verdict}
    )


def find_quote_outliers(facts: DataFrame) -> DataFrame:
    """Find returns more than ten median absolute deviations (MAD) from their fund's median.

    MAD is used because a few extreme quotes would inflate the standard deviation and mask outliers.
    """
    centred_returns = compute_daily_returns(get_daily_quotes(facts)).withColumns(
        {
            "offset": F.col(DAILY_RETURN) - F.median(DAILY_RETURN).over(fund_window()),
            "n_returns": F.count("*").over(fund_window()),
        }
    )
    median_abs_deviation = F.median(F.abs("offset")).over(fund_window())
    return (
        centred_returns.withColumn(
            "score", F.try_divide("offset", median_abs_deviation)
        )
        .where(
            (F.col("n_returns") >= MIN_RETURNS) & (F.abs("score") > OUTLIER_THRESHOLD)
        )
        .select(FUND, REPORT_DATE, SHARE_PRICE, DAILY_RETURN, "score")
    )
