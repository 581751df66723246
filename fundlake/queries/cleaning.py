"""Queries that clean raw records and audit their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.audits import deliveries, drift, timeliness
from fundlake.plans.cleaning import clean_daily, clean_registry
from fundlake.plans.repairs import build_repair_log
from fundlake.plans.subclasses import consolidate
from fundlake.queries.snapshot import Snapshot
from fundlake.session import scratch_folder
from fundlake.sources.parquet import write_parquet


def clean_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate raw registry records into one row per valid fund, without nulls.

    Inconsistent key formats and duplicate funds make the raw records unsafe to join. The first
    record per fund is kept, and an unknown class falls back to the fund type.
    """
    return clean_registry(Snapshot(spark, data_dir).raw_registry)


def clean_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw daily records into typed rows with net flow, one per fund, date and file.

    Records without a valid key or date are dropped and unparseable measures default to zero, so
    downstream steps never receive unparsed strings or nulls.
    """
    return clean_daily(Snapshot(spark, data_dir).raw_daily)


def repair_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Brazilian-format dates and amounts that cleaning cannot parse, with repaired values.

    Review this list before applying the repairs upstream of cleaning.
    """
    return build_repair_log(Snapshot(spark, data_dir).raw_daily)


def consolidate_subclasses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw daily records across subclasses into one row per fund and date.

    Standard cleaning keeps only the first subclass of an umbrella fund, understating its totals.
    """
    return consolidate(Snapshot(spark, data_dir).raw_daily)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw table, lake table and registry extract for writing, with failure reasons.

    An empty dataset, a null key or a duplicate registry key would break downstream joins.
    """
    snapshot = Snapshot(spark, data_dir)
    return deliveries.evaluate_quality_gates(
        registries={
            name: snapshot.read(name) for name in ("cad_fi_raw", "lake_cad_fi")
        },
        dailies={
            name: snapshot.read(name) for name in ("inf_diario_raw", "lake_inf_diario")
        },
        extracts=snapshot.extracts,
    )


def stage_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit table of row counts after each pipeline stage.

    When a load has fewer rows than expected, this shows which stage dropped them.
    """
    snapshot = Snapshot(spark, data_dir)
    row_counts = deliveries.count_rows_by_stage(
        snapshot.raw_registry, snapshot.raw_daily
    )
    return write_parquet(row_counts, scratch_folder(spark, "stage-volumes"))


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund attributes with conflicting values across duplicate registry records.

    Deduplication silently keeps the first record. This shows the values it discards.
    """
    return deliveries.find_registry_conflicts(Snapshot(spark, data_dir).raw_registry)


def zeroed_measures_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that cleaning coerces to zero, per file and measure.

    A zeroed quote looks like a total loss in the reports. The counts distinguish true zeros from
    missing, unparseable and overflowing values.
    """
    return deliveries.count_zeroed_measures(Snapshot(spark, data_dir).raw_daily)


def warehouse_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaned values that would violate each warehouse column's constraints.

    A single overlong string or numeric overflow fails the entire load. This finds all violations
    in advance and includes an example fund to investigate.
    """
    snapshot = Snapshot(spark, data_dir)
    return deliveries.find_constraint_violations(
        snapshot.raw_registry, snapshot.raw_daily
    )


def cross_file_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lake reports that appear in multiple source files and show what changed between them.

    Exact duplicates are harmless, but restatements should be applied to the warehouse.
    """
    return deliveries.find_restatements(Snapshot(spark, data_dir).lake_daily)


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the arrival lag in days and the revisions for each report date.

    Shows how long to wait for late-arriving data before publishing a day's market totals.
    """
    return timeliness.compute_reporting_completeness(
        Snapshot(spark, data_dir).raw_daily
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-of-magnitude drift per raw file and measure, relative to all other files.

    Catches files reported in thousands or with swapped columns, which pass value-level checks.
    """
    return drift.compute_measure_drift(Snapshot(spark, data_dir).raw_daily)


def mistyped_report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records whose year is inconsistent with their arrival date, with corrected dates.

    These dates pass cleaning, and a future-dated record would remain its fund's latest for years.
    """
    return timeliness.find_mistyped_years(Snapshot(spark, data_dir).raw_daily)
