"""Incremental processing: update the lake's daily rows from new or changed raw files only."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.text import name_matches
from fundlake.operators.columns import union_all
from fundlake.operators.dedup import keep_last
from fundlake.operators.joins import filter_existing_keys
from fundlake.plans import cleaning
from fundlake.plans.processing import daily_files
from fundlake.schemas import REPORT_DATE, FILE_NAME, FUND
from fundlake.session import materialize
from fundlake.sources import storage
from fundlake.sources.table import Metadata, Table

log = logging.getLogger(__name__)

_RUN = "run"
_REISSUED = "reissued"


class IncrementalFileTable:
    """A table of cleaned rows in ``folder`` that supports replacing rows by source file.

    Each run appends a few large files to ``rows``, regardless of the number of source files, and
    rewrites nothing. The ``ledger`` then records which run holds each source file. The ledger
    update commits the run, so it becomes visible to readers atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.rows = Table(spark, storage.join(folder, "rows"), partition_by=F.col(_RUN))
        self.ledger = Table(spark, storage.join(folder, "ledger"))

    def exists(self) -> bool:
        """Return whether any run has been committed."""
        return self.ledger.exists()

    def n_runs(self) -> int:
        """Return the number of committed runs. Each is a partition of ``rows``, numbered from 1."""
        return self.ledger.note(_RUN, 0)

    def read(self) -> DataFrame:
        """Return the rows from the latest version of each file.

        Only reissued files take part in the anti join. They are few and Spark knows their actual
        size, so it normally broadcasts them and avoids shuffling the rows.
        """
        ledger_df = self.ledger.read()
        committed_df = self.rows.read().where(
            F.col(_RUN) <= ledger_df.agg(F.max(_RUN)).scalar()
        )
        reissued_df = (
            ledger_df.where(_REISSUED)
            .select(FILE_NAME, _RUN)
            .toDF("reissued_file", "latest_run")
        )
        is_superseded = (F.col(FILE_NAME) == F.col("reissued_file")) & (
            F.col(_RUN) < F.col("latest_run")
        )
        return committed_df.join(
            materialize(reissued_df, "reissued"), is_superseded, "left_anti"
        ).drop(_RUN)

    def touched_since(self, run_id: int) -> DataFrame:
        """Return the rows added by runs after ``run_id``, plus the older rows they replaced."""
        added_df = self.rows.read(range(run_id + 1, self.n_runs() + 1))
        reissued_df = self.ledger.read().where(
            F.col(_REISSUED) & (F.col(_RUN) > run_id)
        )
        if reissued_df.isEmpty():
            return added_df
        replaced_df = filter_existing_keys(
            self.rows.read(range(run_id + 1)), reissued_df, [FILE_NAME]
        )
        return added_df.unionByName(replaced_df)

    def files(self, like: DataFrame) -> DataFrame:
        """Return each file's ledger entry, projected to the columns of ``like``."""
        return (
            self.ledger.read().select(*like.columns) if self.exists() else like.limit(0)
        )

    def swap(
        self, files_df: DataFrame, rows_df: DataFrame, metadata: Metadata | None = None
    ) -> None:
        """Replace all rows of the files in ``files_df`` with ``rows_df``.

        ``files_df`` holds one ledger entry per ``file_name``.
        """
        run_id = self.n_runs() + 1
        # Overwrite the partition, since an interrupted run may have left rows under this run id.
        self.rows.replace(
            rows_df.withColumn(_RUN, F.lit(run_id)), [run_id], spread=False
        )

        new_entries_df = files_df.withColumns(
            {_RUN: F.lit(run_id), _REISSUED: F.lit(False)}
        )
        all_entries_df = union_all([self.files(like=new_entries_df), new_entries_df])
        latest_df = keep_last(all_entries_df, [FILE_NAME], [_RUN], count_as="n_entries")
        ledger_df = latest_df.withColumn(
            _REISSUED, F.col(_REISSUED) | (F.col("n_entries") > 1)
        )
        self.ledger.replace(
            ledger_df.drop("n_entries"), notes={**(metadata or {}), _RUN: run_id}
        )


def process_changed_files(
    ingested_df: DataFrame, raw_dir: str, daily_table: IncrementalFileTable
) -> DataFrame:
    """Clean only new or changed daily files and replace their rows in ``daily_table``.

    ``ingested_df`` is the report from :func:`fundlake.plans.ingest.ingest`. Changes are detected by
    comparing its checksums with the ledger. Returns each ``file_name`` with its ``action``: 'new',
    'replaced' or 'kept'.
    """
    is_daily = name_matches(F.col("raw_name"), cleaning.DAILY_PATTERN)
    current_df = ingested_df.where(is_daily & (F.col("status") == "written")).select(
        F.col("raw_name").alias(FILE_NAME), "sha256"
    )
    previous_df = daily_table.files(like=current_df).withColumnRenamed(
        "sha256", "recorded"
    )
    action = (
        F.when(F.col("recorded").isNull(), "new")
        .when(F.col("recorded") != F.col("sha256"), "replaced")
        .otherwise("kept")
    )
    actions_df = current_df.join(previous_df, FILE_NAME, "left").withColumn(
        "action", action
    )
    changed_df = actions_df.where(F.col("action") != "kept").select(*current_df.columns)
    # Collect only the file names, which Spark needs to plan the scan.
    file_names = [row[FILE_NAME] for row in changed_df.select(FILE_NAME).collect()]
    log.info("%d daily files are new or changed", len(file_names))
    if file_names or not daily_table.exists():
        source = daily_files(ingested_df.sparkSession, raw_dir).only(file_names)
        raw_df = source.read(cleaning.DAILY_LAYOUT, required=[FUND, REPORT_DATE])
        daily_table.swap(changed_df, cleaning.clean_daily(raw_df, "position"))
    return actions_df.select(FILE_NAME, "action")
