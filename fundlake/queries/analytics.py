"""Performance, risk, flow and market analytics queries over the warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundlake.analytics import (
    classes,
    coverage,
    flows,
    growth,
    managers,
    market,
    money_weighted,
    performance,
    quotes,
    risk,
    similarity,
    sketches,
    spellings,
)
from fundlake.operators.columns import union_all
from fundlake.plans.reports import find_hot_funds
from fundlake.queries.snapshot import Snapshot
from fundlake.schemas import (
    ADMINISTRATOR,
    FUND_CLASS,
    REPORT_DATE,
    FUND,
    MANAGER,
    FUND_NAME,
    REPORT_ID,
)
from fundlake.session import scratch_folder
from fundlake.sources.parquet import write_parquet


def max_drawdown_per_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's maximum drawdown with its peak, trough and recovery dates.

    Unlike the daily drawdown report, this gives a single metric for comparing funds.
    """
    return performance.compute_max_drawdowns(Snapshot(spark, data_dir).facts)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period in which a fund's quote was below its previous peak.

    Depth, duration and recovery date distinguish one severe drawdown from many shallow ones.
    """
    return performance.find_drawdown_episodes(Snapshot(spark, data_dir).facts)


def monthly_fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closing quote, monthly return and cumulative return per fund and month.

    Fund performance is published and compared monthly. A monthly return requires a quote in the
    immediately preceding month.
    """
    return performance.compute_monthly_returns(Snapshot(spark, data_dir).facts)


def fund_fact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's latest position, trailing returns and current drawdown.

    Produces one summary row per fund for dashboards and client reports.
    """
    snapshot = Snapshot(spark, data_dir)
    return performance.build_fact_sheets(snapshot.facts, snapshot.funds)


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's money-weighted growth, which accounts for the timing of cash flows.

    It is lower than the quote's growth when inflows precede a loss or outflows precede a gain.
    """
    return money_weighted.compute_money_weighted_growth(Snapshot(spark, data_dir).facts)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 21-return rolling and exponentially weighted (EWMA) volatility per fund and date.

    Both are annualised and have no look-ahead. The EWMA reacts faster to shocks.
    """
    return risk.rolling_volatility(Snapshot(spark, data_dir).facts)


def fund_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's volatility, reward-to-risk ratio, value at risk and expected shortfall.

    The last two use the worst 5% of the fund's historical returns, so no distribution is assumed.
    """
    return risk.compute_risk_profiles(Snapshot(spark, data_dir).facts)


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each fund's value at risk by comparing observed and expected breach counts.

    Identifies funds with rare, sudden losses, for which volatility-based limits are unreliable.
    """
    return risk.backtest_value_at_risk(Snapshot(spark, data_dir).facts)


def quote_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose daily return is an outlier for the fund.

    Most are data entry errors. The threshold is median-based, so it is robust to those errors.
    """
    return risk.find_quote_outliers(Snapshot(spark, data_dir).facts)


def frozen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more reports with an unchanged quote, with the net flow of each run.

    Investors who trade at a stale price gain or lose at the expense of the other investors.
    """
    return quotes.find_stale_quotes(Snapshot(spark, data_dir).facts)


def misplaced_decimal_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that are off by a power of ten and suggest a corrected value.

    A single such quote can set a false peak that distorts all of the fund's later drawdowns.
    """
    return quotes.find_misplaced_decimals(Snapshot(spark, data_dir).facts)


def class_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an asset-weighted daily return index for each fund class.

    The index is the class benchmark. Returns are weighted by the previous report's net assets.
    """
    snapshot = Snapshot(spark, data_dir)
    return classes.compute_class_return_index(snapshot.facts, snapshot.funds)


def fund_beta_to_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each fund's daily returns on the average return of its class.

    Beta is the sensitivity to the class; alpha is the daily return the class does not explain.
    """
    snapshot = Snapshot(spark, data_dir)
    return classes.compute_fund_betas(snapshot.facts, snapshot.funds)


def class_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten funds per class and month.

    Funds are ranked by monthly return, and each row includes the number of funds ranked.
    """
    snapshot = Snapshot(spark, data_dir)
    return classes.rank_top_funds(snapshot.facts, snapshot.funds)


def class_asset_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each class's monthly change in assets into entries, exits, flows and performance.

    The components reconcile exactly and separate investment performance from new money.
    """
    snapshot = Snapshot(spark, data_dir)
    return growth.build_asset_bridge(snapshot.facts, snapshot.funds)


def performance_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month quartile transitions and flows per class and return quartile.

    Shows whether outperformance persists and whether investor flows follow past returns.
    """
    snapshot = Snapshot(spark, data_dir)
    return growth.compute_performance_persistence(snapshot.facts, snapshot.funds)


def flow_rollup_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up flows per class into monthly, quarterly, yearly and overall totals.

    Shows how flows are distributed across the market. Periods come from the calendar dimension.
    """
    snapshot = Snapshot(spark, data_dir)
    return flows.rollup_flows_by_period(
        snapshot.facts, snapshot.funds, snapshot.calendar
    )


def seven_day_flow_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow over a trailing window of seven calendar days per fund and report date.

    The standard report averages seven rows, which can span months for a fund that seldom reports.
    """
    return flows.compute_rolling_net_flow(Snapshot(spark, data_dir).facts)


def redemption_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's streaks of five or more consecutive reports with net outflows.

    Streaks are an early sign of a run on a fund. Each includes the outflow as a share of assets.
    """
    return flows.redemption_streaks(Snapshot(spark, data_dir).facts)


def redemption_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's worst 30-day outflow rate and apply it to the latest net assets.

    A fund should be able to cover the stressed outflow without forced sales.
    """
    return flows.compute_redemption_stress(Snapshot(spark, data_dir).facts)


def net_asset_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose net assets do not reconcile with the previous report.

    The quote and net flow should explain the change in net assets. A residual above 5% means one
    of the three was misreported.
    """
    return flows.find_net_asset_breaks(Snapshot(spark, data_dir).facts)


def filled_daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's quote and net assets for every weekday, forward-filling gaps.

    Without forward-filling, market totals drop whenever a large fund misses a report.
    """
    snapshot = Snapshot(spark, data_dir)
    return coverage.forward_fill_positions(snapshot.facts, snapshot.calendar)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive business days on which a fund did not report.

    Identifies the missing reports to request. An open-ended gap means the fund stopped reporting.
    """
    return coverage.find_reporting_gaps(Snapshot(spark, data_dir).facts)


def fund_survival(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute the share of each class's funds still reporting, by days since their first report.

    Averages over active funds have survivorship bias. This shows how many funds had closed by
    ``as_of``, which defaults to the latest date on which enough funds reported.
    """
    snapshot = Snapshot(spark, data_dir)
    return coverage.compute_survival_curves(snapshot.facts, snapshot.funds, as_of)


def reports_with_version_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to the fund version that was valid on its report date.

    The as-of join attributes each report to its class and manager at the time, not the current ones.
    """
    snapshot = Snapshot(spark, data_dir)
    reports = snapshot.facts.select(REPORT_ID, FUND, REPORT_DATE)
    fund_columns = (FUND_NAME, FUND_CLASS, ADMINISTRATOR, MANAGER)
    return market.join_fund_version_as_of(
        reports, snapshot.funds, *fund_columns, hot=find_hot_funds(reports)
    )


def administrator_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each administrator's month-end net assets, market share and rank.

    Funds are attributed to their administrator at the time, so transfers do not restate history.
    """
    snapshot = Snapshot(spark, data_dir)
    return market.compute_administrator_shares(snapshot.facts, snapshot.funds)


def manager_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asset concentration among managers, and the largest manager, per class and month."""
    snapshot = Snapshot(spark, data_dir)
    return market.compute_manager_concentration(snapshot.facts, snapshot.funds)


def assets_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of fund counts, assets and holders by state, fund type and target investors.

    Dashboards can slice this small aggregate without rescanning the fact table.
    """
    snapshot = Snapshot(spark, data_dir)
    return market.build_assets_cube(snapshot.facts, snapshot.funds)


def manager_change_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fund's net flow in the 30 days before and after each manager change.

    Shows whether investors redeem when a manager leaves.
    """
    snapshot = Snapshot(spark, data_dir)
    return managers.compute_manager_change_flows(snapshot.facts, snapshot.funds)


def manager_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group managers into connected components linked by fund transfers.

    These groups often reveal affiliated firms.
    """
    return managers.group_connected_managers(Snapshot(spark, data_dir).funds)


def resolve_manager_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each manager name variant in the fund dimension and extracts to a canonical name.

    Typos, missing accents and omitted legal suffixes would otherwise split one manager's totals.
    """
    snapshot = Snapshot(spark, data_dir)
    return spellings.resolve_spellings(union_all([snapshot.funds, snapshot.extracts]))


def correlated_sibling_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all fund pairs with the same manager and a daily return correlation of at least 0.9.

    Most are feeder funds of the same portfolio, so holding several provides no diversification.
    """
    snapshot = Snapshot(spark, data_dir)
    return similarity.find_correlated_funds_by_manager(snapshot.facts, snapshot.funds)


def approx_twin_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund pairs with near-identical returns, regardless of manager.

    Hashing avoids an all-pairs comparison. It may miss a few pairs but returns no false
    positives.
    """
    return similarity.find_similar_funds(Snapshot(spark, data_dir).facts)


def approx_reporting_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily fund sketches and merge them to estimate the distinct fund count per period.

    Distinct counts are not additive, but sketches are mergeable, so the facts are read only once.
    """
    daily_sketches = sketches.build_daily_fund_sketches(Snapshot(spark, data_dir).facts)
    return sketches.estimate_reporting_funds(
        write_parquet(daily_sketches, scratch_folder(spark, "fund-sketches"))
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return quantiles per class and month.

    The median and tail quantiles come from sketches that stay small regardless of class size.
    """
    snapshot = Snapshot(spark, data_dir)
    return sketches.estimate_return_quantiles(snapshot.facts, snapshot.funds)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds that account for at least 1% of the raw daily rows.

    These heavy hitters inflate source files and cause skew. A fixed-size sketch finds them in one pass.
    """
    return sketches.find_heavy_hitters(Snapshot(spark, data_dir).raw_daily)
