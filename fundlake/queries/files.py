"""Queries that ingest and process downloaded files, publish to the lake and build the reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.audits.deliveries import file_layouts
from fundlake.functions.numbers import total
from fundlake.plans import processing
from fundlake.plans.cleaning import REGISTRY_LAYOUT
from fundlake.plans.date_formats import DATE_FORMAT, DEFAULT_DATE_FORMATS
from fundlake.plans.end_to_end import run_all_stages
from fundlake.plans.incremental import IncrementalFileTable, process_changed_files
from fundlake.plans.ingest import ingest, ingest_new, read_zipped_daily
from fundlake.plans.lake import Lake, publish
from fundlake.queries.snapshot import SCHEMAS, Snapshot
from fundlake.schemas import FILE_NAME, MONEY_TOTAL, PORTFOLIO_VALUE
from fundlake.session import create_local_dataframe, scratch_folder
from fundlake.sources.parquet import write_parquet
from fundlake.sources.table import Table


def ingest_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract downloads to a raw folder and return one row per delivered file or corrupt archive.

    Downstream stages then read only uncompressed files. For duplicate file names, the latest
    delivery is written. Corrupt archives are reported without blocking the other files.
    """
    landing_dir, arrivals = Snapshot(spark, data_dir).landing()
    return ingest(spark, landing_dir, scratch_folder(spark, "raw"), arrivals)


def read_registry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw registry records as strings, with their file name and record number.

    No cleaning is applied, so values can be traced to their source record. Each file is parsed
    using its own header, and multiline quoted fields are supported.
    """
    source = processing.registry_files(spark, Snapshot(spark, data_dir).raw_folder())
    return source.read(REGISTRY_LAYOUT).withColumnRenamed("position", "record_no")


def read_zipped_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all daily records in the downloaded archives as strings and record corrupt archives.

    This allows querying old deliveries without extracting them. Each archive member is parsed
    using its own header, and values are left unchanged.
    """
    landing_dir, _ = Snapshot(spark, data_dir).landing()
    records, corrupt_archives = read_zipped_daily(spark, landing_dir)
    write_parquet(corrupt_archives, scratch_folder(spark, "damaged-archives"))
    return records


def audit_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw CSV file's layout and whether it would fail processing.

    A single malformed file fails the whole processing run. This audit finds all such files up
    front and exposes schema drift in the headers.
    """
    return file_layouts(spark, Snapshot(spark, data_dir).raw_folder())


def process_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and write the raw registry files, then return the output table.

    Deduplication keeps the first record per fund. The table is overwritten only if the result is
    non-empty with unique, non-null keys, so a bad delivery cannot wipe it out.
    """
    path = scratch_folder(spark, "registry")
    outcome = processing.process_registry(
        spark, Snapshot(spark, data_dir).raw_folder(), path
    )
    return _read_output_table(spark, outcome, path, SCHEMAS["lake_cad_fi"])


def process_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and write the raw daily files, then return the output table.

    All layouts are converted to typed rows with net flow. Deduplication keeps the first record per
    file, fund and date. Duplicates across files are retained because they may be restatements.
    """
    path = scratch_folder(spark, "daily")
    outcome = processing.process_daily(
        spark, Snapshot(spark, data_dir).raw_folder(), path
    )
    return _read_output_table(spark, outcome, path, SCHEMAS["lake_inf_diario"])


def process_mixed_date_formats(
    spark: SparkSession,
    data_dir: str,
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Clean, validate and write raw daily rows using per-file date formats, then return the table.

    Strict cleaning drops every row of a day-first delivery. Here the format is inferred from each
    file's first parsable date and recorded with the file's input and output row counts.
    """
    path = scratch_folder(spark, "daily")
    raw_daily = Snapshot(spark, data_dir).raw_daily
    outcome, file_formats = processing.process_daily_records(
        raw_daily, path, date_formats
    )
    write_parquet(file_formats, scratch_folder(spark, "file-formats"))
    return _read_output_table(
        spark, outcome, path, f"{SCHEMAS['lake_inf_diario']}, {DATE_FORMAT} string"
    )


def process_raw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process both datasets in the raw folder and return the counts and status of each.

    This runs the full processing stage. A missing or invalid dataset leaves its existing table
    unchanged and does not block the other.
    """
    raw_dir = Snapshot(spark, data_dir).raw_folder()
    return processing.process_raw(spark, raw_dir, scratch_folder(spark, "processed"))


def process_new_files_only(
    spark: SparkSession, data_dir: str, first_run: date = date(2024, 8, 1)
) -> DataFrame:
    """Process files landed before ``first_run``, then incrementally process new or changed files.

    Returns one row per daily file, with the second run's action and its final row count and value.
    """
    landing_dir, arrivals = Snapshot(spark, data_dir).landing()
    raw_dir = scratch_folder(spark, "raw")
    ingest_log = Table(spark, scratch_folder(spark, "ingested"))
    daily_table = IncrementalFileTable(spark, scratch_folder(spark, "daily"))
    for run_arrivals in (arrivals.where(F.to_date("landed_at") < first_run), arrivals):
        ingested = ingest_new(ingest_log, landing_dir, raw_dir, run_arrivals)
        actions = process_changed_files(ingested, raw_dir, daily_table)
    file_totals = (
        daily_table.read()
        .groupBy(FILE_NAME)
        .agg(
            F.count("*").alias("n_rows"),
            total(PORTFOLIO_VALUE, MONEY_TOTAL).alias("total_value"),
        )
    )
    return actions.join(file_totals, FILE_NAME, "left").na.fill(0)


def publish_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both cleaned tables from a processed folder to a lake and return each outcome.

    Rows and funds are counted at the destination to verify that the copy is readable. A failure
    in one table does not block the others.
    """
    snapshot = Snapshot(spark, data_dir)
    processed_dir = scratch_folder(spark, "processed")
    processed_paths = Lake.at(processed_dir)
    write_parquet(snapshot.lake_registry, processed_paths.registry)
    write_parquet(snapshot.lake_daily, processed_paths.daily)
    return publish(spark, processed_dir, scratch_folder(spark, "lake"))


def files_to_returns_report(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 9, 1)
) -> DataFrame:
    """Run the end-to-end pipeline against an empty warehouse and return the returns report.

    Extracts, cleans, validates, publishes and loads the downloads, then writes both standard
    reports. Row counts are recorded for each stage.
    """
    landing_dir, arrivals = Snapshot(spark, data_dir).landing()
    root_dir = scratch_folder(spark, "stages")
    return run_all_stages(spark, landing_dir, root_dir, as_of, arrivals).returns


def _read_output_table(
    spark: SparkSession, outcome: processing.ProcessingOutcome, path: str, schema: str
) -> DataFrame:
    if outcome.status != "written":
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)
