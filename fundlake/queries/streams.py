"""Streaming jobs replayed over stored tables in micro-batches, restarting after each batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.dates import month_start
from fundlake.plans.refresh import ReportTable
from fundlake.plans.reports import RETURNS_COLUMNS
from fundlake.queries.snapshot import Snapshot
from fundlake.schemas import (
    REPORT_DATE,
    EXTRACT_DATE,
    FILE_NAME,
    FUND,
    NET_FLOW,
    SHARE_PRICE,
    REPORT_ID,
    ROW_ID,
)
from fundlake.session import scratch_folder
from fundlake.sources.table import Table
from fundlake.streaming import deliveries, loading, reports
from fundlake.streaming.alerts import raise_drawdown_alerts
from fundlake.streaming.replay import replay


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of downloads replayed out of order and return the final daily table.

    The table keeps the rows from each raw file's latest valid delivery. Corrupt and malformed
    deliveries are quarantined without failing the stream.
    """
    landing_dir, arrivals = Snapshot(spark, data_dir).landing()
    lake = deliveries.LiveLake.at(spark, scratch_folder(spark, "lake"))
    job = partial(deliveries.clean_arrivals, landing_dir=landing_dir, lake=lake)
    replay(arrivals, F.xxhash64("source_name"), job)
    return lake.daily.read()


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, future-dated and late raw rows per arrival date and return the final counts.

    This makes a broken or lagging feed visible on the same day.
    """
    counts = _create_scratch_table(spark, "delivery-counts")
    job = partial(deliveries.monitor_deliveries, counts=counts)
    records = Snapshot(spark, data_dir).raw_daily.select(
        ROW_ID, "landed_at", FUND, REPORT_DATE
    )
    replay(records, F.col(ROW_ID), job)
    return counts.read()


def stream_load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load streamed raw daily rows, deduplicated by fund and date, and return the appended facts.

    Reports reach the warehouse without waiting for a nightly load. Duplicates are dropped
    regardless of how late they arrive.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    max_existing_id = warehouse.facts.highest_id()
    job = partial(loading.load_arriving_facts, warehouse=warehouse)
    replay(snapshot.raw_daily, F.col(ROW_ID), job)
    return warehouse.facts.read().where(F.col(REPORT_ID) > max_existing_id)


def stream_fund_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain fund versions from out-of-order extracts and return the final history.

    A late extract can split a version or change its start date. The result matches a full rebuild.
    """
    history = _create_scratch_table(spark, "history")
    observations = _create_scratch_table(
        spark, "sightings", partition_by=F.col(EXTRACT_DATE)
    )
    job = partial(loading.maintain_versions, history=history, sightings=observations)
    replay(Snapshot(spark, data_dir).extracts, F.xxhash64(EXTRACT_DATE), job)
    return history.read()


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each fund's latest position as facts arrive and return the final positions.

    A correction replaces the report for its date, but a late report never overwrites a newer one.
    """
    positions = _create_scratch_table(spark, "positions")
    job = partial(reports.maintain_positions, positions=positions)
    facts = Snapshot(spark, data_dir).facts.select(FUND, *reports.POSITION_COLUMNS)
    replay(facts, F.col(REPORT_ID), job)
    return positions.read()


def stream_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the returns report as facts arrive and return the final report.

    After each batch it matches a full rebuild over all facts received, including late arrivals.
    """
    snapshot = Snapshot(spark, data_dir)
    report = ReportTable(spark, scratch_folder(spark, "returns"))
    seen_facts = _create_scratch_table(
        spark, "seen", partition_by=month_start(REPORT_DATE)
    )
    job = partial(
        reports.maintain_returns, funds=snapshot.funds, report=report, seen=seen_facts
    )
    replay(
        snapshot.facts.select(REPORT_ID, FUND, REPORT_DATE, SHARE_PRICE, NET_FLOW),
        F.col(REPORT_ID),
        job,
    )
    return report.read().select(*RETURNS_COLUMNS)


def stream_weekly_class_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly flows per class from out-of-order lake files and return the final totals.

    A restatement retracts the previous report's contribution to avoid double counting.
    """
    snapshot = Snapshot(spark, data_dir)
    totals = _create_scratch_table(spark, "weekly-flows")
    counted_reports = _create_scratch_table(
        spark, "counted", partition_by=month_start(REPORT_DATE)
    )
    job = partial(
        reports.maintain_weekly_flows,
        funds=snapshot.funds,
        totals=totals,
        counted=counted_reports,
    )
    replay(snapshot.lake_daily, F.xxhash64(FILE_NAME), job)
    return totals.read()


def stream_drawdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor incoming facts for drawdowns of 10% or more and return all alerts raised.

    Each drawdown raises one alert, which stays open until the fund recovers to its previous peak.
    """
    alerts = _create_scratch_table(spark, "alerts")
    alert_state = _create_scratch_table(spark, "watch")
    job = partial(raise_drawdown_alerts, alerts=alerts, watch=alert_state)
    facts = Snapshot(spark, data_dir).facts.select(
        REPORT_ID, FUND, REPORT_DATE, SHARE_PRICE
    )
    replay(facts, F.col(REPORT_ID), job)
    return alerts.read()


def _create_scratch_table(
    spark: SparkSession, label: str, partition_by: Column | None = None
) -> Table:
    return Table(spark, scratch_folder(spark, label), partition_by)
