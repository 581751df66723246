"""Ingestion: extract source files from the landing directory into the raw directory."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.functions.text import name_matches
from fundlake.operators.columns import union_all
from fundlake.operators.dedup import keep_last
from fundlake.plans.cleaning import DAILY_LAYOUT, DAILY_PATTERN
from fundlake.session import materialize
from fundlake.sources import archives, delimited, storage
from fundlake.sources.table import Table

log = logging.getLogger(__name__)

# Sort order for deduplicating deliveries of the same raw file; the last one is kept.
DELIVERY_ORDER = ("landed_at", "source_name")

_REPORT_COLUMNS = ("source_name", "raw_name", "n_bytes", "sha256", "status")
_RECORD_SCHEMA = (
    "source_name string, landed_at timestamp_ntz, path string, entry int, raw_name string, "
    "n_bytes long, sha256 string, status string"
)


def ingest(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    arrivals_df: DataFrame | None = None,
    record: Table | None = None,
) -> DataFrame:
    """Extract the archives and copy the other files from ``landing_dir`` into ``raw_dir``.

    If a file name is delivered more than once, the latest delivery is written. Corrupt archives
    are skipped. ``arrivals_df`` lists the ``source_name`` and ``landed_at`` of the files to ingest;
    it defaults to all files, with their modification times. If the manifest table ``record`` is
    given, previously written files that are no longer in any source are moved to its directory.

    Returns one row per delivered file, with size, checksum and the status 'written' or
    'superseded', and one row with the status 'failed' per corrupt archive.
    """
    if arrivals_df is None:
        arrivals_df = archives.list_landed_files(spark, landing_dir)
    deliveries, corrupt_df = archives.scan_landed_files(arrivals_df, landing_dir)
    n_written = archives.extract(
        replace(deliveries, rows=_get_latest_deliveries(deliveries.rows)), raw_dir
    )
    log.info("wrote %d new or changed files to %s", n_written, raw_dir)
    outcomes_df = _with_status(deliveries.rows, corrupt_df)
    if record:
        if record.exists():
            _archive_stale_files(record.read(), outcomes_df, raw_dir, record)
        outcomes_df = record.create(StructType.fromDDL(_RECORD_SCHEMA)).replace(
            outcomes_df
        )
    return outcomes_df.select(*_REPORT_COLUMNS)


def ingest_new(
    record: Table, landing_dir: str, raw_dir: str, arrivals_df: DataFrame | None = None
) -> DataFrame:
    """Like :func:`ingest`, but open only new or redelivered source files.

    The manifest table ``record`` tracks the contents of the others, so the cost of a run scales
    with what arrived since the previous one. The raw directory must not be modified between runs.
    Raw files are kept if their source was deleted from the landing directory, and archived if it
    was redelivered without them.
    """
    if arrivals_df is None:
        arrivals_df = archives.list_landed_files(record.spark, landing_dir)
    previous_df = record.create(StructType.fromDDL(_RECORD_SCHEMA)).read()
    join_keys = list(DELIVERY_ORDER)
    new_arrivals_df = arrivals_df.join(previous_df, join_keys, "left_anti")
    deliveries, corrupt_df = archives.scan_landed_files(
        new_arrivals_df, landing_dir, few=True
    )

    unchanged_df = previous_df.join(arrivals_df, join_keys, "left_semi")
    status = F.col("status")
    outcomes_df = _with_status(
        union_all(
            [unchanged_df.where(status != "failed").drop("status"), deliveries.rows]
        ),
        union_all(
            [
                unchanged_df.where(status == "failed"),
                new_arrivals_df.join(corrupt_df, "source_name"),
            ]
        ),
    )
    outcomes_df = materialize(outcomes_df, "outcomes")
    is_written = status == "written"
    extracted_df = previous_df.where(is_written)
    to_extract_df = outcomes_df.where(is_written).join(
        extracted_df, ["raw_name", "sha256"], "left_anti"
    )
    n_written = archives.extract(replace(deliveries, rows=to_extract_df), raw_dir)
    log.info("wrote %d new or changed files to %s", n_written, raw_dir)
    in_landing_df = previous_df.join(arrivals_df, "source_name", "left_semi")
    _archive_stale_files(in_landing_df, outcomes_df, raw_dir, record)
    return record.replace(outcomes_df).select(*_REPORT_COLUMNS)


def read_zipped_daily(
    spark: SparkSession, landing_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the daily records from all archives in ``landing_dir`` as unmodified strings.

    Returns the records, with ``archive_name``, ``member_name`` and ``record_no``, and the
    ``archive_name`` of each corrupt archive. Corrupt archives yield no records.
    """
    arrivals_df = archives.list_landed_files(spark, landing_dir)
    archives_df = arrivals_df.where(
        F.col("source_name").endswith(archives.ARCHIVE_SUFFIX)
    )
    members, corrupt_df = archives.scan_landed_files(archives_df, landing_dir)
    daily_members = members.where(name_matches(F.col("raw_name"), DAILY_PATTERN))
    column_mapping = {"source_name": "archive_name", "raw_name": "member_name"}
    raw_df = delimited.read_members(daily_members, DAILY_LAYOUT)
    return raw_df.withColumnsRenamed(column_mapping), corrupt_df.withColumnsRenamed(
        column_mapping
    )


def _archive_stale_files(
    previous_df: DataFrame, current_df: DataFrame, raw_dir: str, record: Table
) -> None:
    """Move files marked 'written' in ``previous_df`` but not ``current_df`` out of ``raw_dir``."""
    is_written = F.col("status") == "written"
    archive_dir = storage.new_retired_data_path(record.path)
    stale_df = previous_df.where(is_written).join(
        current_df.where(is_written), "raw_name", "left_anti"
    )
    for (name,) in stale_df.select("raw_name").toLocalIterator():
        if storage.exists(record.spark, path := storage.join(raw_dir, name)):
            log.warning(
                "no download holds %s any more; moving it to %s", name, archive_dir
            )
            storage.move(record.spark, path, storage.join(archive_dir, name))


def _get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return keep_last(deliveries_df, ["raw_name"], DELIVERY_ORDER)


def _with_status(deliveries_df: DataFrame, corrupt_df: DataFrame) -> DataFrame:
    join_keys = ["source_name", "raw_name"]
    written_df = _get_latest_deliveries(deliveries_df).select(
        *join_keys, F.lit("written").alias("status")
    )
    outcomes_df = deliveries_df.join(written_df, join_keys, "left").na.fill(
        {"status": "superseded"}
    )
    failed_df = corrupt_df.withColumns(
        {"raw_name": F.lit(""), "status": F.lit("failed")}
    )
    return union_all([outcomes_df, failed_df])
