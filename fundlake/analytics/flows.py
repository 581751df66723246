"""Fund inflow, redemption and net flow analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.analytics.history import (
    fund_date_window,
    get_latest_daily_reports,
    cumulative_window,
    fund_window,
    with_fund_class,
)
from fundlake.functions.finance import percent_of
from fundlake.functions.numbers import rounded_ratio, total
from fundlake.operators.dedup import keep_first
from fundlake.schemas import (
    FUND_CLASS,
    REPORT_DATE,
    FUND,
    INFLOW,
    MONEY,
    MONEY_TOTAL,
    NET_ASSETS,
    NET_FLOW,
    SHARE_PRICE,
    REDEMPTIONS,
)

FLOW_TOTALS = {"inflow": INFLOW, "redemptions": REDEMPTIONS, "net_flow": NET_FLOW}


def rollup_flows_by_period(
    facts: DataFrame, funds: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Roll up report counts, fund counts and flows per class by month, quarter, year and overall.

    Period columns that a ``grain`` does not use are 0. Dates outside the calendar are excluded.
    """
    period_cols = ["year", "quarter", "month"]
    calendar_periods = calendar.select("date_id", "full_date", *period_cols)
    date_lookup = keep_first(
        calendar_periods, ["full_date"], ["date_id"]
    ).withColumnRenamed("full_date", REPORT_DATE)
    fund_months = (
        get_latest_daily_reports(facts, *FLOW_TOTALS.values())
        .join(date_lookup, REPORT_DATE)
        .groupBy(FUND, *period_cols)
        .agg(
            F.count("*").alias("n"),
            *(F.sum(name).alias(name) for name in FLOW_TOTALS.values()),
        )
    )
    rollup = (
        with_fund_class(fund_months, funds)
        .groupingSets(
            [[FUND_CLASS, *period_cols[:depth]] for depth in range(4)],
            FUND_CLASS,
            *period_cols,
        )
        .agg(
            F.bit_count(F.grouping_id()).alias("unused"),
            F.sum("n").alias("n_reports"),
            F.count_distinct(FUND).alias("n_funds"),
            *(
                total(measure, MONEY_TOTAL).alias(name)
                for name, measure in FLOW_TOTALS.items()
            ),
        )
    )
    grain = F.lit(["month", "quarter", "year", "all"])[F.col("unused")].alias("grain")
    measure_cols = ["n_reports", "n_funds", *FLOW_TOTALS]
    return rollup.select(FUND_CLASS, grain, *period_cols, *measure_cols).na.fill(
        0, period_cols
    )


def compute_rolling_net_flow(facts: DataFrame, n_days: int = 7) -> DataFrame:
    """Compute each fund's rolling sum and mean of net flow over ``n_days`` calendar days."""
    rolling_window = (
        fund_window().orderBy(F.unix_date(REPORT_DATE)).rangeBetween(1 - n_days, 0)
    )
    rolling_totals = get_latest_daily_reports(facts, NET_FLOW).select(
        FUND,
        REPORT_DATE,
        F.count(NET_FLOW).over(rolling_window).alias("n_flows"),
        F.sum(NET_FLOW).over(rolling_window).alias("flow_sum"),
    )
    average = rounded_ratio(F.col("flow_sum"), F.col("n_flows"), MONEY)
    return rolling_totals.withColumn("flow_average", average)


def redemption_streaks(facts: DataFrame, min_reports: int = 5) -> DataFrame:
    """Find runs of consecutive reports with negative net flow, and the share of assets redeemed."""
    is_outflow = F.coalesce(F.col(NET_FLOW) < 0, F.lit(False))
    reports = get_latest_daily_reports(facts, NET_FLOW, NET_ASSETS).withColumns(
        {
            "streak": F.count_if(~is_outflow).over(cumulative_window()),
            "previous_assets": F.lag(NET_ASSETS).over(fund_date_window()),
            "is_last": F.lead(REPORT_DATE).over(fund_date_window()).isNull(),
        }
    )
    streaks = (
        reports.where(is_outflow)
        .groupBy(FUND, "streak")
        .agg(
            F.min(REPORT_DATE).alias("start_date"),
            F.max(REPORT_DATE).alias("end_date"),
            F.count("*").alias("n_reports"),
            F.sum(NET_FLOW).alias("net_flow"),
            F.min_by("previous_assets", REPORT_DATE).alias("assets_before"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .where(F.col("n_reports") >= min_reports)
        .drop("streak")
    )
    opening_assets = F.col("assets_before")
    outflow_pct = F.when(
        opening_assets > 0, percent_of(-F.col("net_flow"), opening_assets, MONEY_TOTAL)
    )
    return streaks.select(
        *streaks.columns[:-1], outflow_pct.alias("outflow_pct"), "ongoing"
    )


def compute_redemption_stress(facts: DataFrame, n_days: int = 30) -> DataFrame:
    """Compute each fund's worst outflow in the ``n_days`` after a report, relative to its assets then.

    ``stressed_outflow`` applies that share to the latest assets to estimate the cash needed if the
    outflow recurred. Ties resolve to the earliest date. Funds with no net outflow are excluded.
    """
    forward_window = (
        fund_window().orderBy(F.unix_date(REPORT_DATE)).rangeBetween(1, n_days)
    )
    assets = F.col(NET_ASSETS)
    outflow_share = -F.col("net_flow").cast("double") / assets
    outflow_record = F.struct(
        REPORT_DATE, NET_ASSETS, "net_flow", outflow_share.alias("outflow_share")
    )
    worst_outflows = (
        get_latest_daily_reports(facts, NET_ASSETS, NET_FLOW)
        .withColumn("net_flow", F.sum(NET_FLOW).over(forward_window))
        .where(assets > 0)
        .groupBy(FUND)
        .agg(
            F.max_by(
                outflow_record, F.struct(outflow_share, -F.unix_date(REPORT_DATE))
            ).alias("worst"),
            F.max_by(assets, REPORT_DATE).alias("latest_assets"),
        )
        .select(FUND, "worst.*", "latest_assets")
    )
    stressed_outflow = F.col("outflow_share") * F.col("latest_assets")
    return worst_outflows.where(F.col("net_flow") < 0).withColumn(
        "stressed_outflow", stressed_outflow
    )


def find_net_asset_breaks(facts: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Find reports whose net assets do not reconcile with the previous report, quote change and flow.

    ``tolerance`` is the maximum allowed difference, as a fraction of the previous net assets.
    """
    reports = get_latest_daily_reports(
        facts, SHARE_PRICE, NET_ASSETS, NET_FLOW
    ).withColumns(
        {
            "previous_date": F.lag(REPORT_DATE).over(fund_date_window()),
            "previous_quote": F.lag(SHARE_PRICE).over(fund_date_window()),
            "previous_assets": F.lag(NET_ASSETS).over(fund_date_window()),
        }
    )
    quote = F.col(SHARE_PRICE)
    assets = F.col(NET_ASSETS)
    previous_quote = F.col("previous_quote")
    previous_assets = F.col("previous_assets").cast("double")
    has_valid_inputs = (
        (quote > 0) & (assets > 0) & (previous_quote > 0) & (previous_assets > 0)
    )
    expected_assets = F.try_divide(previous_assets * quote, previous_quote) + F.col(
        NET_FLOW
    )
    return reports.where(
        has_valid_inputs
        & (F.abs(assets - expected_assets) > tolerance * previous_assets)
    ).select(
        FUND,
        REPORT_DATE,
        "previous_date",
        NET_ASSETS,
        expected_assets.alias("expected_assets"),
        (assets - expected_assets).alias("difference"),
    )
