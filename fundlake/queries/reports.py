"""Full builds and incremental refreshes of the returns and drawdown reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.columns import union_all
from fundlake.plans import refresh, reports
from fundlake.plans.corrections import upsert_reports
from fundlake.plans.load import load_facts
from fundlake.plans.update import update_from_lake
from fundlake.plans.versions import merge_versions
from fundlake.queries.snapshot import Snapshot
from fundlake.queries.warehouse import LOAD_DATE
from fundlake.session import scratch_folder


def daily_returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fact's percent return, with the fund name and a moving average of net flow.

    Returns are relative to the previous report regardless of its age, so each fund's first report
    is excluded. The moving average covers seven result rows, not seven days.
    """
    snapshot = Snapshot(spark, data_dir)
    return reports.build_returns_report(snapshot.facts, snapshot.funds)


def drawdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fact's drawdown from its fund's peak, sorted by largest drawdown first.

    The peak is the running maximum share price. The drawdown is the loss, as of that report, for
    an investor who bought at the peak.
    """
    return reports.drawdown_report(Snapshot(spark, data_dir).facts)


def refresh_returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the returns report, load facts from the lake and return the refreshed report.

    Each fund is recomputed only from the month of its earliest new date onward, which also corrects
    the rows that follow a late-arriving fact. The result matches a full rebuild.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    report = refresh.ReportTable(spark, scratch_folder(spark, "returns"))
    refresh.follow_returns(report, warehouse)
    load_facts(warehouse, snapshot.lake_daily)
    return refresh.follow_returns(report, warehouse)


def refresh_drawdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the drawdown report, load facts from the lake and return the refreshed report.

    Each fund's previous peak is carried forward, and a late-arriving peak increases subsequent
    drawdowns. The result matches a full rebuild.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    report = refresh.ReportTable(spark, scratch_folder(spark, "drawdowns"))
    refresh.follow_drawdowns(report, warehouse)
    load_facts(warehouse, snapshot.lake_daily)
    return refresh.follow_drawdowns(report, warehouse)


def refresh_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the returns report, upsert the lake's restatements and return the refreshed report.

    A restated fact keeps its id, so the upsert records its fund and date for the refresh.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    report = refresh.ReportTable(spark, scratch_folder(spark, "returns"))
    refresh.follow_returns(report, warehouse)
    upsert_reports(warehouse, snapshot.lake_daily)
    return refresh.follow_returns(report, warehouse)


def refresh_after_fund_changes(
    spark: SparkSession, data_dir: str, as_of: date = LOAD_DATE
) -> DataFrame:
    """Write the returns report, merge the lake's registry and return the refreshed report.

    Facts are unchanged. Only funds that gained or lost a current version are recomputed, and rows
    of renamed funds are updated with the new name.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    report = refresh.ReportTable(spark, scratch_folder(spark, "returns"))
    refresh.follow_returns(report, warehouse)
    merge_versions(warehouse, snapshot.lake_registry, as_of)
    return refresh.follow_returns(report, warehouse)


def update_warehouse_and_reports(
    spark: SparkSession, data_dir: str, as_of: date = LOAD_DATE
) -> DataFrame:
    """Write both reports, update them and the warehouse from the lake, and return their union.

    This is the recurring run for an existing warehouse: changed funds get new versions, corrections
    overwrite stored values, and the reports are refreshed incrementally.
    """
    snapshot = Snapshot(spark, data_dir)
    reports_dir = scratch_folder(spark, "reports")
    warehouse = snapshot.warehouse()
    refresh.refresh_reports(warehouse, reports_dir)
    updated = update_from_lake(snapshot.lake, warehouse, reports_dir, as_of)
    report_dfs = {"returns": updated.returns, "drawdown": updated.drawdowns}
    return union_all(
        df.select(F.lit(name).alias("report"), "*") for name, df in report_dfs.items()
    )
