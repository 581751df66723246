"""Incremental pipeline update, from newly downloaded files through to the reports.

Every step is idempotent and keeps its own checkpoint, so an update interrupted at any point is
completed by the next run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.dates import date_literal
from fundlake.operators.columns import union_all
from fundlake.operators.joins import filter_existing_keys, filter_new_keys
from fundlake.plans.calendar import extend_calendar
from fundlake.plans.corrections import upsert_reports, withdraw_reports
from fundlake.plans.end_to_end import PipelineResults
from fundlake.plans.incremental import IncrementalFileTable, process_changed_files
from fundlake.plans.ingest import ingest_new
from fundlake.plans.lake import Lake
from fundlake.plans.load import add_placeholder_funds
from fundlake.plans.processing import process_registry
from fundlake.plans.refresh import refresh_reports
from fundlake.plans.versions import merge_versions
from fundlake.plans.warehouse import Warehouse
from fundlake.schemas import REPORT_DATE, FILE_NAME, FUND
from fundlake.session import create_local_dataframe, materialize
from fundlake.sources import storage
from fundlake.sources.parquet import read_parquet, write_parquet
from fundlake.sources.table import Table

_SUMMARY_SCHEMA = "subject string, status string, count long"


def update_all_stages(
    spark: SparkSession, landing_dir: str, root: str, as_of: date | None = None
) -> DataFrame:
    """Incrementally update the warehouse under ``root`` and its two reports from ``landing_dir``.

    Unlike a full run, this also applies corrections: a changed fund gets a new version, and each
    fund and date is upserted from its latest file. A fund that reports before it is registered gets
    a placeholder version. Reports missing from a reissued file are withdrawn.

    Returns the ``count`` per ``subject`` and ``status``.
    """
    raw_dir, processed_dir, lake_dir, warehouse_dir = (
        storage.join(root, name) for name in ("raw", "processed", "lake", "warehouse")
    )
    warehouse = Warehouse(spark, warehouse_dir).create()
    ingested = ingest_new(
        Table(spark, storage.join(lake_dir, "ingested")), landing_dir, raw_dir
    )

    registry_path = Lake.at(processed_dir).registry
    registry = process_registry(spark, raw_dir, registry_path)
    if registry.status == "written":
        merge_versions(
            warehouse, read_parquet(spark, registry_path), as_of or date.today()
        )

    daily = IncrementalFileTable(spark, storage.join(lake_dir, "daily"))
    actions = process_changed_files(ingested, raw_dir, daily)
    merge_new_runs(warehouse, daily)
    refresh_reports(warehouse)

    file_statuses = {
        "downloaded files": ingested,
        "daily files": actions.toDF(FILE_NAME, "status"),
    }
    status_groups = (
        df.groupBy(F.lit(name).alias("subject"), "status")
        for name, df in file_statuses.items()
    )
    fund_counts = create_local_dataframe(
        spark, [("funds", registry.status, registry.rows_clean)], _SUMMARY_SCHEMA
    )
    return union_all([*(grouped.count() for grouped in status_groups), fund_counts])


def update_from_lake(
    lake: Lake, warehouse: Warehouse, reports_dir: str, as_of: date
) -> PipelineResults:
    """Merge the lake's funds and daily reports into ``warehouse`` and refresh both report tables.

    Funds are merged first so that facts for new funds can be loaded. Row counts per stage are
    written to ``volumes`` in ``reports_dir``. A rerun leaves funds, facts and reports unchanged.
    """
    spark = warehouse.create().spark
    daily = read_parquet(spark, lake.daily)
    funds = merge_versions(warehouse, read_parquet(spark, lake.registry), as_of)
    new_dates = extend_calendar(warehouse, daily).rows
    facts = upsert_reports(warehouse, daily)
    reports = refresh_reports(warehouse, reports_dir)

    stages = {
        "funds": funds,
        "calendar": new_dates.withColumn("action", F.lit("added")),
        "facts": facts,
    }
    stages |= {
        name: df.withColumn("action", F.lit("stored")) for name, df in reports.items()
    }
    action_groups = (
        df.groupBy(F.lit(name).alias("stage"), "action") for name, df in stages.items()
    )
    row_counts = union_all(
        grouped.agg(F.count("*").alias("n_rows")) for grouped in action_groups
    )
    return PipelineResults(
        **reports,
        volumes=write_parquet(row_counts, storage.join(reports_dir, "volumes")),
    )


def merge_new_runs(warehouse: Warehouse, daily: IncrementalFileTable) -> None:
    """Sync the fact table with ``daily`` for each fund and date changed since the last merge.

    Rows from all files are considered for those keys, so the result does not depend on arrival
    order. Facts with no remaining source row are moved to the ``archived_facts`` table.
    """
    checkpoint_key = f"runs:{daily.ledger.path}"
    n_merged_runs = warehouse.facts.note(checkpoint_key, 0)
    n_completed_runs = daily.n_runs()
    if n_merged_runs == n_completed_runs:
        return

    key_cols = [FUND, REPORT_DATE]
    changed_keys = materialize(
        daily.touched_since(n_merged_runs).select(*key_cols).distinct(), "touched"
    )
    recent = daily.read().where(
        F.col(REPORT_DATE)
        >= date_literal(changed_keys.agg(F.min(REPORT_DATE)).first()[0])
    )
    candidates = materialize(
        filter_existing_keys(recent, changed_keys, key_cols), "contenders"
    )
    add_placeholder_funds(warehouse, candidates)
    upsert_reports(warehouse, candidates)
    withdrawn_keys = materialize(
        filter_new_keys(changed_keys, candidates, key_cols), "withdrawn"
    )
    withdraw_reports(warehouse, withdrawn_keys, warehouse.side_table("archived_facts"))
    extend_calendar(warehouse)
    warehouse.facts.annotate({checkpoint_key: n_completed_runs})
