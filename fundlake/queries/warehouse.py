"""Queries that load, correct, audit and export the warehouse."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.audits import integrity
from fundlake.operators.columns import union_all
from fundlake.plans import calendar, corrections, export, load, versions
from fundlake.plans.drill import load_with_injected_failures
from fundlake.plans.quarantine import load_or_quarantine, replay_unknown_funds
from fundlake.plans.warehouse import Warehouse
from fundlake.queries.snapshot import Snapshot
from fundlake.schemas import FILE_NAME, FUND, NET_FLOW
from fundlake.session import materialize, scratch_folder
from fundlake.sources.database import Database, embedded_database
from fundlake.sources.parquet import write_parquet

LOAD_DATE = date(2024, 3, 1)
DATABASE_URL_SETTING = "spark.fundlake.databaseUrl"


def load_fund_dimension(
    spark: SparkSession, data_dir: str, as_of: date = LOAD_DATE
) -> DataFrame:
    """Append new funds from the lake to the fund dimension and return the appended rows.

    Reports are only loaded for funds in the dimension. Existing funds are not updated, and a single
    value that violates a column constraint rejects the entire append.
    """
    snapshot = Snapshot(spark, data_dir)
    return load.load_funds(snapshot.warehouse(), snapshot.lake_registry, as_of).rows


def load_calendar_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar twice into a 'new' and the 'stored' warehouse and return the added rows.

    The calendar is only populated when empty, so the step is idempotent and safe in every load.
    """
    warehouses = {
        "new": Warehouse(spark, scratch_folder(spark, "warehouse")),
        "stored": Snapshot(spark, data_dir).warehouse(),
    }
    return union_all(
        calendar.load_calendar(warehouse).rows.select(
            F.lit(name).alias("warehouse"), "*"
        )
        for name, warehouse in warehouses.items()
        for _ in range(2)
    )


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the calendar to cover all loaded and pending reports and return the appended dates.

    The calendar load only populates it once, so later reports would otherwise be dropped from every
    join to the calendar.
    """
    snapshot = Snapshot(spark, data_dir)
    return calendar.extend_calendar(snapshot.warehouse(), snapshot.lake_daily).rows


def load_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new lake reports for known funds to the fact table and return the appended rows.

    Measures are rounded to the warehouse column types. Existing (fund, date) keys are skipped, so
    the load is idempotent.
    """
    snapshot = Snapshot(spark, data_dir)
    return load.load_facts(snapshot.warehouse(), snapshot.lake_daily).rows


def load_star_schema(
    spark: SparkSession, data_dir: str, as_of: date = LOAD_DATE
) -> DataFrame:
    """Load funds, calendar and facts from the lake and return row counts and status per table.

    This runs the full load stage. Funds are loaded first so that reports for new funds are
    included. If a table's load is rejected, the remaining tables are skipped.
    """
    snapshot = Snapshot(spark, data_dir)
    return load.load_warehouse(snapshot.lake, snapshot.warehouse(), as_of)


def resume_stopped_load(
    spark: SparkSession, data_dir: str, as_of: date = LOAD_DATE
) -> DataFrame:
    """Resume a load after two injected failures and return control totals per fund.

    The failures occur between two tables and during the fact append. The totals must match those of
    an uninterrupted load, which shows that a restart neither loses nor duplicates rows.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = load_with_injected_failures(
        spark, snapshot.lake, snapshot.warehouse().root, as_of
    )
    return integrity.compute_fund_control_totals(
        warehouse.facts.read(), warehouse.funds.read()
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw daily rows, quarantine the rejected ones and return each row's outcome.

    A bad row neither fails the load nor is dropped: it is stored as filed, with a rejection reason.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    quarantine = warehouse.side_table("quarantine")
    return load_or_quarantine(
        warehouse, snapshot.raw_daily, quarantine, delivery="inf_diario_raw"
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, as_of: date = LOAD_DATE
) -> DataFrame:
    """Quarantine bad rows, replay them after loading new funds and return both outcomes per row.

    A fund often reports before it is registered. Its reports are recovered directly from the
    quarantine table, without rereading the raw deliveries.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    quarantine = warehouse.side_table("quarantine")
    load_or_quarantine(
        warehouse, snapshot.raw_daily, quarantine, delivery="inf_diario_raw"
    )
    load.load_funds(warehouse, snapshot.lake_registry, as_of)
    return replay_unknown_funds(warehouse, quarantine, delivery="inf_diario_raw")


def load_unregistered_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lake reports with placeholders for unregistered funds and return those funds' totals.

    This handles late-arriving dimension rows: a new fund can report before it is registered, and a
    standard load drops those reports.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    daily_df = snapshot.lake_daily
    registry_df = snapshot.lake_registry
    placeholders_df = load.add_placeholder_funds(warehouse, daily_df, registry_df).rows
    loaded_df = load.load_facts(warehouse, daily_df).rows
    totals_df = loaded_df.groupBy(FUND).agg(
        F.count("*").alias("n_loaded"), F.sum(NET_FLOW).alias("net_flow")
    )
    return (
        placeholders_df.select(FUND, "valid_from")
        .join(totals_df, FUND, "left")
        .na.fill(0)
    )


def upsert_restated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and restated lake reports and return all facts with the action applied to each.

    A standard load skips existing (fund, date) keys, so it never applies corrections. Here the row
    from the latest file overwrites the latest stored row.
    """
    snapshot = Snapshot(spark, data_dir)
    return corrections.upsert_reports(snapshot.warehouse(), snapshot.lake_daily)


def reload_fact_month(
    spark: SparkSession, data_dir: str, month: date = date(2024, 1, 1)
) -> DataFrame:
    """Overwrite one month of facts from the lake and return control totals for all months.

    Use this when an entire month has been republished. The new rows are validated first, and other
    months are unaffected.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    corrections.reload_month(warehouse, snapshot.lake_daily, month)
    return integrity.compute_monthly_control_totals(warehouse.facts.read())


def compact_repeated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facts by fund and date and return the rewritten table.

    Duplicate loads double-count flows and add spurious zero returns. The most recently loaded row
    is kept and the duplicates are archived, so no row is lost.
    """
    warehouse = Snapshot(spark, data_dir).warehouse()
    return corrections.compact_facts(warehouse, warehouse.side_table("archived_facts"))


def fact_layout_lookups(
    spark: SparkSession,
    data_dir: str,
    fund: str | None = None,
    day: date = date(2023, 6, 30),
) -> DataFrame:
    """Write the facts in a lookup-optimized layout, then look up a ``fund`` and a ``day``.

    Partitioning by month and sorting files by fund lets both lookups skip most of the table.
    ``fund`` defaults to the fund with the most rows.
    """
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse")).create()
    facts_df = warehouse.facts.append(Snapshot(spark, data_dir).facts)
    if fund is None:
        top_fund = facts_df.groupBy(FUND).count().orderBy(F.desc("count"), FUND).first()
        fund = top_fund[FUND] if top_fund else ""
    lookups = {
        "fund": warehouse.reports_of_fund(fund),
        "date": warehouse.reports_of_day(day),
    }
    return union_all(
        df.select(F.lit(name).alias("lookup"), "*") for name, df in lookups.items()
    )


def merge_fund_versions(
    spark: SparkSession, data_dir: str, as_of: date = LOAD_DATE
) -> DataFrame:
    """Merge the lake registry into the SCD Type 2 dimension and return each version and its action.

    When a fund's attributes change, its current version is closed and a new one is inserted, so
    historical reports keep the name and manager that were in effect at the time.
    """
    snapshot = Snapshot(spark, data_dir)
    return versions.merge_versions(snapshot.warehouse(), snapshot.lake_registry, as_of)


def rebuild_fund_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each fund's version history from the registry extracts, then write and return it.

    This recovers the history missing from a dimension that was loaded append-only.
    """
    history_df = versions.build_version_history(Snapshot(spark, data_dir).extracts)
    return write_parquet(history_df, scratch_folder(spark, "fund-history"))


def registry_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds added, removed or changed between consecutive registry extracts.

    Each changed attribute has its own row, with the old and new values, for review or alerting.
    """
    return versions.build_change_log(Snapshot(spark, data_dir).extracts)


def audit_fund_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds whose stored versions violate the dimension's SCD Type 2 rules.

    Multiple current versions duplicate a fund's rows in the returns report, and a missing current
    version drops them. Overlaps and gaps have the same effects on point-in-time joins.
    """
    return integrity.find_version_violations(Snapshot(spark, data_dir).funds)


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations and duplicate facts per month.

    The fact table has no foreign key constraints, so a violation would otherwise only show up as an
    incorrect total.
    """
    snapshot = Snapshot(spark, data_dir)
    return integrity.check_referential_integrity(
        snapshot.facts, snapshot.funds, snapshot.calendar
    )


def reconcile_lake_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, matching and mismatched reports per date between the lake and the warehouse.

    This shows whether a load is complete and which dates need a restatement or a reload.
    """
    snapshot = Snapshot(spark, data_dir)
    return integrity.reconcile(snapshot.lake_daily, snapshot.facts)


def export_to_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Export the star schema over JDBC and return key ranges and counts read from the database.

    If neither ``url`` nor ``spark.fundlake.databaseUrl`` is set, an embedded database is used,
    which is only accessible in local mode.
    """
    warehouse = Snapshot(spark, data_dir).warehouse()
    with _database(spark, url) as database:
        return materialize(
            export.export_warehouse(warehouse, database), "export-summary"
        )


def load_lake_into_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    cut: str = "inf_diario_fi_202402",
) -> DataFrame:
    """Load the lake directly into a database in two batches and return the stored funds.

    The database generates IDs, populates the version columns and enforces the schema. The first
    batch contains the files whose names sort before ``cut``. See :func:`export_to_database` for
    how ``url`` is resolved.
    """
    snapshot = Snapshot(spark, data_dir)
    is_first_batch = F.col(FILE_NAME) < cut
    with _database(spark, url) as database:
        for batch_filter in (is_first_batch, ~is_first_batch):
            daily_df = snapshot.lake_daily.where(batch_filter)
            export.load_database(database, snapshot.lake_registry, daily_df)
        return materialize(export.stored_funds(database), "stored-funds")


def _database(spark: SparkSession, url: str | None) -> AbstractContextManager[Database]:
    if url := url or spark.conf.get(DATABASE_URL_SETTING, None):
        return nullcontext(Database(spark, url))
    return embedded_database(spark, scratch_folder(spark, "database"))
