"""Reporting coverage: gap detection, forward filling and fund survival analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.analytics.history import (
    fund_date_window,
    get_latest_daily_reports,
    cumulative_window,
    with_fund_class,
)
from fundlake.functions.dates import date_literal, is_weekday
from fundlake.schemas import FUND_CLASS, REPORT_DATE, FUND, NET_ASSETS, SHARE_PRICE
from fundlake.session import create_local_dataframe


def forward_fill_positions(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill each fund's quote and net assets to every calendar weekday of its lifetime.

    Zeros are treated as missing, because the cleaning step replaces unparseable values with zero.
    """
    weekdays = calendar.select("full_date").where(is_weekday("full_date"))
    min_date, max_date = map(
        date_literal, weekdays.agg(F.min("full_date"), F.max("full_date")).first()
    )

    def forward_fill(value_col: str, measure: str) -> Column:
        valid_value = F.when(F.col(measure) != 0, F.col(value_col))
        return F.last(valid_value, ignorenulls=True).over(cumulative_window())

    filled_reports = get_latest_daily_reports(facts, SHARE_PRICE, NET_ASSETS).select(
        FUND,
        REPORT_DATE,
        F.coalesce(
            F.date_sub(F.lead(REPORT_DATE).over(fund_date_window()), 1), REPORT_DATE
        ).alias("holds_until"),
        forward_fill(SHARE_PRICE, SHARE_PRICE).alias(SHARE_PRICE),
        forward_fill(REPORT_DATE, SHARE_PRICE).alias("quote_date"),
        forward_fill(NET_ASSETS, NET_ASSETS).alias(NET_ASSETS),
    )
    # Explode each report into the dates it covers to avoid cross joining funds with the calendar.
    start = F.greatest(REPORT_DATE, min_date)
    end = F.least("holds_until", max_date)
    daily_positions = filled_reports.withColumn(
        "full_date", F.explode(F.when(start <= end, F.sequence(start, end)))
    )
    is_reported = (F.col("full_date") == F.col(REPORT_DATE)).alias("reported")
    return daily_positions.join(weekdays, "full_date", "left_semi").select(
        FUND, "full_date", is_reported, SHARE_PRICE, "quote_date", NET_ASSETS
    )


def find_reporting_gaps(facts: DataFrame) -> DataFrame:
    """Find runs of consecutive business days that a fund missed after its first report.

    A business day is a weekday on which any fund reported. ``resumed_on`` is null if the fund has
    not resumed reporting.
    """
    reports = facts.where(is_weekday(REPORT_DATE)).select(FUND, REPORT_DATE)
    # Safe to collect: the size is bounded by the number of distinct dates, not the number of facts.
    report_dates = sorted(
        row[REPORT_DATE] for row in reports.select(REPORT_DATE).distinct().collect()
    )
    business_days = create_local_dataframe(
        facts.sparkSession,
        zip(
            report_dates,
            range(len(report_dates)),
            [None, *report_dates],
            [*report_dates[1:], None],
        ),
        f"{REPORT_DATE} date, nth long, day_before date, day_after date",
    )

    def get_next_value(col_name: str, default: object = None) -> Column:
        return F.coalesce(F.lead(col_name).over(fund_date_window()), F.lit(default))

    gaps = (
        reports.distinct()
        .join(F.broadcast(business_days), REPORT_DATE)
        .select(
            FUND,
            F.col("day_after").alias("first_missing"),
            get_next_value("day_before", max(report_dates, default=None)).alias(
                "last_missing"
            ),
            (get_next_value("nth", len(report_dates)) - F.col("nth") - 1).alias(
                "n_days"
            ),
            get_next_value(REPORT_DATE).alias("resumed_on"),
        )
    )
    return gaps.where(F.col("n_days") > 0)


def compute_survival_curves(
    facts: DataFrame,
    funds: DataFrame,
    as_of: date | None = None,
    max_inactive_days: int = 30,
) -> DataFrame:
    """Estimate the share of funds per class still reporting ``n_days`` after their first stored report.

    Uses the Kaplan-Meier estimator. A fund has stopped if its last report is more than
    ``max_inactive_days`` before ``as_of``, which defaults to :func:`get_last_covered_date`. Other
    funds are right-censored at their last report or ``as_of``, whichever is earlier. Returns one
    row per class and age at which a fund stopped.
    """
    cutoff_date = date_literal(as_of or get_last_covered_date(facts))
    last_day = F.least(F.max(REPORT_DATE), cutoff_date)
    lifetimes = facts.groupBy(FUND).agg(
        F.datediff(last_day, F.min(REPORT_DATE)).alias("n_days"),
        last_day.alias("last_day"),
    )
    lifetimes = with_fund_class(lifetimes.where(F.col("n_days") >= 0), funds)
    inactive_days = F.datediff(cutoff_date, "last_day")
    counts_by_age = (
        lifetimes.withColumn("stopped", inactive_days > max_inactive_days)
        .groupBy(FUND_CLASS, "n_days")
        .agg(F.count("*").alias("n_funds"), F.count_if("stopped").alias("n_stopped"))
    )
    # Each window partition has one row per age in days, regardless of the number of funds.
    class_window = Window.partitionBy(FUND_CLASS)
    n_at_risk = F.sum("n_funds").over(class_window.orderBy(F.desc("n_days")))
    conditional_survival = 1 - F.col("n_stopped") / F.col("n_at_risk")
    return (
        counts_by_age.select(
            FUND_CLASS, "n_days", n_at_risk.alias("n_at_risk"), "n_stopped"
        )
        .where(F.col("n_stopped") > 0)
        .withColumn(
            "surviving_share",
            F.product(conditional_survival).over(class_window.orderBy("n_days")),
        )
    )


def get_last_covered_date(facts: DataFrame, min_share: float = 0.02) -> date | None:
    """Return the latest date on which at least ``min_share`` of the peak daily fund count reported.

    At least two funds are required, unless no date has that many. The threshold excludes dates
    with mistyped years while tolerating a large decline in the number of funds.
    """
    daily_fund_counts = facts.groupBy(REPORT_DATE).agg(F.count_distinct(FUND)).collect()
    peak_count = max((n_funds for _, n_funds in daily_fund_counts), default=0)
    threshold = max(min(2, peak_count), min_share * peak_count)
    return max(
        (day for day, n_funds in daily_fund_counts if n_funds >= threshold),
        default=None,
    )
