"""End-to-end pipeline: ingest, process, publish, load and report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.columns import union_all
from fundlake.operators.quality import count_rows_by_stage
from fundlake.plans.ingest import ingest
from fundlake.plans.lake import DEFAULT_PREFIX, Lake, publish, with_status
from fundlake.plans.load import load_warehouse
from fundlake.plans.processing import process_raw
from fundlake.plans.reports import drawdown_report, build_returns_report
from fundlake.plans.warehouse import Warehouse
from fundlake.sources import storage
from fundlake.sources.parquet import write_parquet
from fundlake.sources.table import Table


class PipelineResults(NamedTuple):
    """The two output reports, plus the row count and status per stage and dataset."""

    returns: DataFrame
    drawdowns: DataFrame
    volumes: DataFrame


def run_all_stages(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    as_of: date | None = None,
    arrivals_df: DataFrame | None = None,
    date_formats: Sequence[str] = (),
) -> PipelineResults:
    """Run the pipeline on the files in ``landing_dir`` and write the two standard reports.

    Output goes to the ``raw``, ``processed``, ``lake``, ``warehouse`` and ``reports`` directories
    under ``root``. The last holds the three tables of :class:`PipelineResults`. Runs are
    idempotent: the same input files produce the same warehouse and reports.
    """
    raw_dir, processed_dir, lake_dir, warehouse_dir, reports_dir = (
        storage.join(root, name)
        for name in ("raw", "processed", "lake", "warehouse", "reports")
    )
    ingested_df = ingest(
        spark, landing_dir, raw_dir, arrivals_df, Table(spark, f"{raw_dir}.record")
    )
    outcomes_df = process_raw(spark, raw_dir, processed_dir, date_formats)
    published_df = with_status(publish(spark, processed_dir, lake_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    loaded_df = load_warehouse(
        Lake.at(storage.join(lake_dir, DEFAULT_PREFIX)), warehouse, as_of
    )
    reports = write_reports(warehouse, reports_dir)

    counts_by_stage = {
        "ingested": ingested_df.groupBy("status")
        .count()
        .select(F.lit("files"), "count", "status"),
        "read": outcomes_df.select("dataset", "rows_read", "status"),
        "cleaned": outcomes_df.select("dataset", "rows_clean", "status"),
        "published": published_df.select("table_name", "n_rows", "status"),
        "stored": loaded_df.select("table_name", "rows_after", "status"),
        "reported": count_rows_by_stage(reports).withColumn("status", F.lit("written")),
    }
    volumes_df = union_all(
        df.toDF("subject", "n_rows", "status").select(F.lit(stage).alias("stage"), "*")
        for stage, df in counts_by_stage.items()
    )
    saved_volumes_df = write_parquet(
        volumes_df.hint("rebalance"), storage.join(reports_dir, "volumes")
    )
    return PipelineResults(**reports, volumes=saved_volumes_df)


def write_reports(warehouse: Warehouse, output_dir: str) -> dict[str, DataFrame]:
    """Write the ``returns`` and ``drawdowns`` reports to ``output_dir`` and read them back."""
    facts_df = warehouse.facts.read()
    funds_df = warehouse.funds.read()
    reports = {
        "returns": build_returns_report(facts_df, funds_df),
        "drawdowns": drawdown_report(facts_df),
    }
    return {
        name: write_parquet(df, storage.join(output_dir, name))
        for name, df in reports.items()
    }
