"""Fund performance analytics: monthly returns, fact sheets and drawdowns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.analytics.history import (
    fund_date_window,
    get_current_funds,
    get_daily_quotes,
    get_adjacent_month_value,
    cumulative_window,
    fund_window,
)
from fundlake.functions.dates import month_start
from fundlake.functions.finance import FALL_PCT, drawdown_pct, return_pct
from fundlake.schemas import (
    REPORT_DATE,
    FUND,
    SHAREHOLDER_COUNT,
    FUND_NAME,
    NET_ASSETS,
    PRICE,
    SHARE_PRICE,
)

TRAILING_DAYS = (30, 90, 365)


def compute_monthly_returns(facts: DataFrame) -> DataFrame:
    """Compute the closing quote, monthly return and cumulative return per fund and month."""
    monthly_quotes = (
        get_daily_quotes(facts)
        .repartition(FUND)
        .groupBy(FUND, month_start(REPORT_DATE).alias("month_start"))
        .agg(
            F.count("*").alias("n_quotes"),
            F.max(REPORT_DATE).alias("close_date"),
            F.max_by(SHARE_PRICE, REPORT_DATE).alias("close_quote"),
            F.min_by(SHARE_PRICE, REPORT_DATE).alias("open_quote"),
        )
    )
    with_base_quotes = monthly_quotes.withColumns(
        {
            "last_close": get_adjacent_month_value("close_quote", -1),
            "first_quote": F.first("open_quote").over(
                fund_window().orderBy("month_start")
            ),
        }
    )
    close_quote = F.col("close_quote")
    return with_base_quotes.withColumns(
        {
            "return_pct": return_pct(close_quote, F.col("last_close")),
            "cumulative_pct": return_pct(close_quote, F.col("first_quote")),
        }
    ).drop("open_quote", "last_close", "first_quote")


def build_fact_sheets(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Build one row per fund with its latest position, trailing returns and current drawdown."""
    quotes = get_daily_quotes(facts, NET_ASSETS, SHAREHOLDER_COUNT)
    quotes_with_age = quotes.withColumn(
        "age", F.datediff(F.max(REPORT_DATE).over(fund_window()), REPORT_DATE)
    )
    position_cols = (SHARE_PRICE, NET_ASSETS, SHAREHOLDER_COUNT)
    fund_summaries = quotes_with_age.groupBy(FUND).agg(
        F.max(REPORT_DATE).alias("last_date"),
        F.max(SHARE_PRICE).alias("peak"),
        *(F.max_by(name, REPORT_DATE).alias(name) for name in position_cols),
        *(
            F.max_by(
                SHARE_PRICE, F.when(F.col("age") >= days, F.col(REPORT_DATE))
            ).alias(f"base_{days}")
            for days in TRAILING_DAYS
        ),
    )
    quote = F.col(SHARE_PRICE)
    return fund_summaries.join(
        get_current_funds(funds, FUND_NAME), FUND, "left"
    ).select(
        FUND,
        FUND_NAME,
        "last_date",
        *position_cols,
        *(
            return_pct(quote, F.col(f"base_{n}")).alias(f"return_{n}d_pct")
            for n in TRAILING_DAYS
        ),
        drawdown_pct(quote, F.col("peak"), FALL_PCT).alias("drawdown_pct"),
    )


def find_drawdown_episodes(facts: DataFrame) -> DataFrame:
    """Find each run of reports below the fund's running peak, with its depth and recovery date."""
    return _summarize_peak_periods(facts).where(F.col("n_reports") > 0)


def compute_max_drawdowns(facts: DataFrame) -> DataFrame:
    """Compute each fund's maximum drawdown with its peak, trough and recovery dates.

    Ties resolve to the earliest drawdown. The dates are null if the fund has no drawdown.
    """
    has_drawdown = F.col("n_reports") > 0
    date_cols = ("trough_date", "peak_date", "recovery_date")
    candidate = F.struct(
        _ratio_sort_key(F.col("trough_quote"), F.col("peak_quote")),
        *(F.when(has_drawdown, F.col(name)).alias(name) for name in date_cols),
        "depth_pct",
    )
    max_drawdowns = (
        _summarize_peak_periods(facts)
        .groupBy(FUND)
        .agg(
            F.sum(F.col("n_reports") + 1).alias("n_quotes"),
            F.min(candidate).alias("worst"),
        )
    )
    return max_drawdowns.select(
        FUND,
        "n_quotes",
        F.col("worst.depth_pct").alias("max_drawdown_pct"),
        "worst.peak_date",
        "worst.trough_date",
        "worst.recovery_date",
    )


def _summarize_peak_periods(facts: DataFrame) -> DataFrame:
    """Return one row per quote at the fund's running peak, summarizing any drawdown that follows."""
    quotes_with_peak = get_daily_quotes(facts).withColumns(
        {
            "peak_quote": F.max(SHARE_PRICE).over(cumulative_window()),
            "next_date": F.lead(REPORT_DATE).over(fund_date_window()),
        }
    )
    is_peak = F.col(SHARE_PRICE) == F.col("peak_quote")
    peak_periods = (
        quotes_with_peak.withColumn(
            "peak_date",
            F.max(F.when(is_peak, F.col(REPORT_DATE))).over(cumulative_window()),
        )
        .groupBy(FUND, "peak_date", "peak_quote")
        .agg(
            F.min_by(REPORT_DATE, F.struct(SHARE_PRICE, REPORT_DATE)).alias(
                "trough_date"
            ),
            F.min(SHARE_PRICE).alias("trough_quote"),
            (F.count("*") - 1).alias("n_reports"),
            F.max_by("next_date", REPORT_DATE).alias("recovery_date"),
        )
    )
    depth = drawdown_pct(F.col("trough_quote"), F.col("peak_quote"), FALL_PCT)
    return peak_periods.select(
        *peak_periods.columns[:-1], depth.alias("depth_pct"), "recovery_date"
    )


def _ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key from a quote ratio's first 36 digits, enough to distinguish any two ratios."""
    scale_factor = F.lit(Decimal(10**PRICE.precision))
    remainder = numerator * scale_factor % denominator
    return F.array(
        *(
            F.call_function("div", value * scale_factor, denominator)
            for value in (numerator, remainder)
        )
    )
