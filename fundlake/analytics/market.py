"""Market share and asset concentration, using current and point-in-time fund attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fundlake.analytics.history import get_current_funds, get_latest_daily_reports
from fundlake.analytics.managers import has_manager
from fundlake.functions.dates import month_start
from fundlake.functions.finance import percent_of
from fundlake.functions.numbers import total
from fundlake.operators.dedup import keep_last
from fundlake.operators.joins import join_version_as_of, lookup_join
from fundlake.operators.ordering import rank_descending
from fundlake.operators.skew import HotKeys
from fundlake.schemas import (
    ADMINISTRATOR,
    AUDIENCE,
    FUND_CLASS,
    REPORT_DATE,
    FUND,
    FUND_TYPE,
    SHAREHOLDER_COUNT,
    MANAGER,
    MONEY_TOTAL,
    NET_ASSETS,
    NOT_INFORMED,
    REPORT_ID,
    STATE,
    VERSION_ID,
)
from fundlake.session import materialize

SUBTOTAL = "(all)"


def join_fund_version_as_of(
    reports: DataFrame, funds: DataFrame, *attributes: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add the id and given ``attributes`` of the fund version valid on each report's date."""
    versions = funds.select(FUND, "valid_from", "valid_to", VERSION_ID, *attributes)
    return join_version_as_of(reports, versions, FUND, REPORT_DATE, VERSION_ID, hot)


def compute_administrator_shares(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute month-end net assets, market share and rank per point-in-time administrator."""
    administrator_assets = materialize(
        join_fund_version_as_of(_get_month_end_snapshots(facts), funds, ADMINISTRATOR)
        .na.fill({ADMINISTRATOR: NOT_INFORMED})
        .groupBy("month_start", ADMINISTRATOR)
        .agg(F.count("*").alias("n_funds"), F.sum(NET_ASSETS).alias("net_assets")),
        "administered",
    )
    market_totals = administrator_assets.groupBy("month_start").agg(
        F.sum("net_assets").alias("market")
    )
    ranked = rank_descending(
        administrator_assets, ["month_start"], "net_assets", "place"
    )
    return lookup_join(ranked, market_totals, ["month_start"]).select(
        *administrator_assets.columns,
        percent_of(F.col("net_assets"), F.col("market"), DecimalType(7, 4)).alias(
            "share_pct"
        ),
        F.col("place").cast("int"),
    )


def compute_manager_concentration(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the concentration of each class's month-end assets by point-in-time manager.

    ``herfindahl`` is the sum of the managers' squared shares: 1 for a monopoly, 1/n for n equal
    shares. ``leader`` is the manager with the most assets, with ties broken by name. Funds without
    a known manager are excluded.
    """
    manager_assets = (
        join_fund_version_as_of(
            _get_month_end_snapshots(facts), funds, FUND_CLASS, MANAGER
        )
        .where(has_manager(F.col(MANAGER)))
        .na.fill({FUND_CLASS: NOT_INFORMED})
        .groupBy(FUND_CLASS, "month_start", MANAGER)
        .agg(F.sum(NET_ASSETS).alias("held"))
    )
    assets = F.col("held").cast("double")
    return manager_assets.groupBy(FUND_CLASS, "month_start").agg(
        F.count("*").alias("n_managers"),
        total("held", MONEY_TOTAL).alias("net_assets"),
        (F.sum(assets**2) / F.sum(assets) ** 2).alias("herfindahl"),
        F.min_by(MANAGER, F.struct(-F.col("held"), MANAGER)).alias("leader"),
        (F.max(assets) / F.sum(assets)).alias("leader_share"),
    )


def build_assets_cube(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Aggregate current funds and their latest assets and shareholders by state, type and audience.

    All subtotals are included. ``rolled_up`` is the grouping id: bits 4, 2 and 1 are set when state,
    type and audience, respectively, are rolled up.
    """
    dimensions = [STATE, FUND_TYPE, AUDIENCE]
    reports = facts.select(FUND, REPORT_DATE, REPORT_ID, NET_ASSETS, SHAREHOLDER_COUNT)
    cube = (
        get_current_funds(funds, *dimensions)
        .na.fill(NOT_INFORMED, dimensions)
        .join(keep_last(reports, [FUND], [REPORT_DATE, REPORT_ID]), FUND, "left")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count("*").alias("n_funds"),
            F.count(REPORT_DATE).alias("n_reporting"),
            total(NET_ASSETS, MONEY_TOTAL).alias("net_assets"),
            total(SHAREHOLDER_COUNT, "long").alias("holders"),
        )
    )
    return cube.na.fill(SUBTOTAL, dimensions).select(
        "rolled_up", *dimensions, "n_funds", "n_reporting", "net_assets", "holders"
    )


def _get_month_end_snapshots(facts: DataFrame) -> DataFrame:
    """Return the last report with positive net assets per fund and month."""
    positions = get_latest_daily_reports(facts, NET_ASSETS).where(F.col(NET_ASSETS) > 0)
    positions_with_month = positions.withColumn("month_start", month_start(REPORT_DATE))
    return keep_last(positions_with_month, [FUND, "month_start"], [REPORT_DATE])
