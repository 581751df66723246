"""Processing: clean and validate raw files to produce the registry and daily lake tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.quality import validate
from fundlake.plans import cleaning
from fundlake.plans.date_formats import DATE_FORMAT, detect_date_formats, with_iso_dates
from fundlake.plans.lake import Lake
from fundlake.schemas import REPORT_DATE, FILE_NAME, FUND, NOT_INFORMED, ROW_ID
from fundlake.session import create_local_dataframe, materialize, meanwhile
from fundlake.sources.delimited import DelimitedFiles, Layout, find_header_name
from fundlake.sources.parquet import staged

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = "dataset string, n_files long, rows_read long, rows_clean long, n_funds long, status string"


class ProcessingOutcome(NamedTuple):
    """The result of processing one dataset. ``status`` is 'written', 'invalid' or 'missing'."""

    dataset: str
    n_files: int = 0
    rows_read: int = 0
    rows_clean: int = 0
    n_funds: int = 0
    status: str = "missing"


def registry_files(spark: SparkSession, raw_dir: str) -> DelimitedFiles:
    """Return the registry files in ``raw_dir``. Their quoted fields may contain line breaks."""
    return DelimitedFiles(spark, raw_dir, cleaning.REGISTRY_PATTERN, multiline=True)


def daily_files(spark: SparkSession, raw_dir: str) -> DelimitedFiles:
    """Return the daily report files in ``raw_dir``."""
    return DelimitedFiles(spark, raw_dir, cleaning.DAILY_PATTERN)


def inspect_files(source: DelimitedFiles, layout: Layout) -> DataFrame:
    """Return each file's structure, ``key_column`` and any ``problem`` that blocks processing.

    ``problem`` is the first match of 'empty', 'no_key', 'no_date' and 'surplus_fields', or 'none'.
    """
    key_column = find_header_name(layout[FUND])
    is_date_missing = (
        find_header_name(layout[REPORT_DATE]).isNull()
        if REPORT_DATE in layout
        else F.lit(False)
    )
    problem = (
        F.when(F.size("header") == 0, "empty")
        .when(key_column.isNull(), "no_key")
        .when(is_date_missing, "no_date")
        .when(F.col("n_long") > 0, "surplus_fields")
        .otherwise("none")
    )
    return source.shapes().withColumns({"key_column": key_column, "problem": problem})


def process_raw(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean, validate and write both datasets; return a :class:`ProcessingOutcome` row for each.

    A dataset that is missing or fails validation leaves its existing table unchanged and does not
    block the other. A malformed file raises before its table is replaced. Both datasets are cleaned
    concurrently, but the daily table is replaced only after the registry job completes.
    """
    lake = Lake.at(processed_dir)
    with meanwhile(
        spark, lambda: process_registry(spark, raw_dir, lake.registry)
    ) as await_registry:
        daily_outcome = process_daily(
            spark, raw_dir, lake.daily, date_formats, wait_for=await_registry
        )
    return create_local_dataframe(
        spark, [await_registry(), daily_outcome], _OUTCOME_SCHEMA
    )


def process_registry(
    spark: SparkSession, raw_dir: str, table_path: str
) -> ProcessingOutcome:
    """Write the first record per fund, ordered by file name and position, to ``table_path``."""
    source = registry_files(spark, raw_dir)
    if not source:
        return _log_outcome(ProcessingOutcome("registry"))
    raw_df = source.read(cleaning.REGISTRY_LAYOUT, required=[FUND], fill=NOT_INFORMED)
    deduped_df = cleaning.deduplicate_registry(raw_df, [FILE_NAME, "position"])
    initial_outcome = ProcessingOutcome("registry", len(source))
    return _write_if_valid(
        initial_outcome,
        deduped_df,
        cleaning.valid_registry_rows,
        table_path,
        unique=True,
    )


def process_daily(
    spark: SparkSession,
    raw_dir: str,
    table_path: str,
    date_formats: Sequence[str] = (),
    wait_for: Callable[[], object] | None = None,
) -> ProcessingOutcome:
    """Write the typed daily rows from all files to ``table_path``, one per fund, date and file.

    Dates must be yyyy-MM-dd unless ``date_formats`` is given, in which case each file may use one
    of those formats. ``wait_for`` is called before the table is replaced; if it raises, the table
    is left unchanged.
    """
    source = daily_files(spark, raw_dir)
    if not source:
        return _log_outcome(ProcessingOutcome("daily"))
    raw_df = source.read(cleaning.DAILY_LAYOUT, [FUND, REPORT_DATE])
    if date_formats:
        formats_df = detect_date_formats(raw_df, "position", date_formats)
        raw_df = with_iso_dates(raw_df, formats_df, date_formats)
    deduped_df = cleaning.deduplicate_daily(raw_df, "position")
    initial_outcome = ProcessingOutcome("daily", len(source))
    return _write_if_valid(
        initial_outcome,
        deduped_df,
        cleaning.valid_daily_rows,
        table_path,
        unique=False,
        wait_for=wait_for,
    )


def process_daily_records(
    raw_df: DataFrame, table_path: str, date_formats: Sequence[str]
) -> tuple[ProcessingOutcome, DataFrame]:
    """Like :func:`process_daily`, but for a DataFrame of raw records with a ``row_id`` column.

    The written rows include their file's ``date_format``. Also returns a summary per ``file_name``
    with that format, ``rows_read`` and ``rows_kept``.
    """
    formats_df = materialize(
        detect_date_formats(raw_df, ROW_ID, date_formats), "date-formats"
    )
    deduped_df = cleaning.deduplicate_daily(
        with_iso_dates(raw_df, formats_df, date_formats), ROW_ID
    )
    deduped_df = materialize(deduped_df, "groups")

    def select_valid_rows(df: DataFrame) -> DataFrame:
        valid_df = cleaning.valid_daily_rows(df)
        return valid_df.join(formats_df, FILE_NAME).select(
            *valid_df.columns, DATE_FORMAT
        )

    initial_outcome = ProcessingOutcome("daily", formats_df.count())
    row_counts_df = deduped_df.groupBy(FILE_NAME).agg(
        F.sum("n_records").alias("rows_read"), F.count_if("is_valid").alias("rows_kept")
    )
    outcome = _write_if_valid(
        initial_outcome, deduped_df, select_valid_rows, table_path, unique=False
    )
    return outcome, formats_df.join(row_counts_df, FILE_NAME)


def _write_if_valid(
    outcome: ProcessingOutcome,
    deduped_df: DataFrame,
    select_valid_rows: Callable[[DataFrame], DataFrame],
    table_path: str,
    unique: bool,
    wait_for: Callable[[], object] | None = None,
) -> ProcessingOutcome:
    """Stage the valid rows and commit them to ``table_path`` if validation passes.

    The source files are scanned once; validation reads only the key column of the staged table.
    """
    observation = Observation()
    valid_df = select_valid_rows(
        deduped_df.observe(observation, F.sum("n_records").alias("n_records"))
    )
    with staged(valid_df, table_path) as (staged_df, commit):
        validation = validate(staged_df, FUND, unique).first()
        outcome = outcome._replace(
            rows_read=observation.get["n_records"] or 0, rows_clean=validation.n_rows
        )
        if not validation.passed:
            log.error(
                "the %s dataset failed validation: %s",
                outcome.dataset,
                validation.reason,
            )
            return _log_outcome(outcome._replace(status="invalid"))
        if wait_for:
            wait_for()
        commit()
    return _log_outcome(outcome._replace(n_funds=validation.n_keys, status="written"))


def _log_outcome(outcome: ProcessingOutcome) -> ProcessingOutcome:
    log.log(
        logging.INFO if outcome.status == "written" else logging.WARNING, "%s", outcome
    )
    return outcome
