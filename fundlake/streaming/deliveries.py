"""Streaming jobs that ingest landed files and monitor raw row arrivals."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlake.functions.text import name_matches
from fundlake.operators.columns import drop_null_rows, union_all
from fundlake.operators.dedup import keep_last
from fundlake.plans.cleaning import (
    DAILY_LAYOUT,
    DAILY_PATTERN,
    clean_daily,
    parse_daily_keys,
)
from fundlake.plans.incremental import IncrementalFileTable
from fundlake.plans.ingest import DELIVERY_ORDER
from fundlake.plans.processing import inspect_files
from fundlake.schemas import REPORT_DATE, FILE_NAME, FUND, MEASURES
from fundlake.session import materialize, scratch_folder, session_setting
from fundlake.sources import archives, storage
from fundlake.sources.delimited import DelimitedFiles
from fundlake.sources.table import Table
from fundlake.streaming.batches import MicroBatch, StreamConfig, upsert

ON_TIME_DAYS = 14
DAY_STATE_STORES = 4


@dataclass(frozen=True)
class LiveLake:
    """Cleaned ``daily`` rows with their delivery metadata, and the ``set_aside`` quarantine table."""

    daily: IncrementalFileTable
    set_aside: Table

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str) -> LiveLake:
        """Return the lake whose tables are stored under ``base_dir``."""
        return cls(
            IncrementalFileTable(spark, storage.join(base_dir, "daily")),
            Table(spark, storage.join(base_dir, "set_aside")),
        )


def read_landing_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the ``source_name`` and ``landed_at`` of files that appear in ``landing_dir``."""
    files_df = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFileAge", "36500d")
        .load(storage.escape_glob(str(landing_dir)))
    )
    return files_df.select(
        storage.scanned_file_name().alias("source_name"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("landed_at"),
    )


def clean_arrivals(
    arrivals: DataFrame, schedule: StreamConfig, landing_dir: str, lake: LiveLake
) -> StreamingQuery:
    """Extract and clean the daily files from incoming downloads and write them to ``lake``.

    For each raw file, the latest valid delivery is kept, regardless of arrival order. Corrupt
    archives and files that could not be processed are quarantined with their ``problem``.
    """
    is_valid = F.col("problem") == "none"
    raw_file_name = F.col("raw_name").alias(FILE_NAME)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(lake.daily.ledger):
            return
        extracted_files, inspected_df = _unpack_and_inspect(batch.rows, landing_dir)
        invalid_df = inspected_df.where(~is_valid).select(
            "source_name", "raw_name", "problem"
        )
        batch.append(lake.set_aside, invalid_df)

        existing_df = lake.daily.files(
            like=inspected_df.select(raw_file_name, *DELIVERY_ORDER)
        )
        valid_df = inspected_df.where(is_valid).select(
            "raw_name", *DELIVERY_ORDER, FILE_NAME
        )
        candidates_df = union_all(
            [existing_df.withColumnRenamed(FILE_NAME, "raw_name"), valid_df]
        )
        latest_df = keep_last(candidates_df, ["raw_name"], DELIVERY_ORDER)
        to_load_df = materialize(drop_null_rows(latest_df, [FILE_NAME]), "winners")
        cleaned_df = clean_daily(
            extracted_files.read(DAILY_LAYOUT, among=to_load_df), "position"
        )
        output_df = cleaned_df.join(to_load_df, FILE_NAME).select(
            FUND, REPORT_DATE, *MEASURES, raw_file_name, "source_name"
        )
        lake.daily.swap(
            to_load_df.select(raw_file_name, *DELIVERY_ORDER), output_df, batch.receipt
        )

    return schedule.start(arrivals, process_batch)


def _unpack_and_inspect(
    arrivals: DataFrame, landing_dir: str
) -> tuple[DelimitedFiles, DataFrame]:
    """Extract daily files to a scratch directory and report each file's or archive's ``problem``.

    A batch can contain several deliveries of one raw name, so each gets a unique ``file_name``.
    """
    spark = arrivals.sparkSession
    landed_files, corrupt_df = archives.scan_landed_files(
        arrivals, landing_dir, few=True
    )
    daily_files_df = landed_files.rows.where(
        name_matches(F.col("raw_name"), DAILY_PATTERN)
    )
    named_files_df = daily_files_df.withColumn(
        FILE_NAME, F.sha2(F.concat_ws("/", "source_name", "raw_name"), 256)
    )
    extract_dir = scratch_folder(spark, "unpacked")
    archives.extract(
        replace(landed_files, rows=named_files_df), extract_dir, name=FILE_NAME
    )

    extracted_files = DelimitedFiles(spark, extract_dir, "*")
    problems_df = inspect_files(extracted_files, DAILY_LAYOUT).select(
        FILE_NAME, "problem"
    )
    inspected_dfs = [
        named_files_df.join(problems_df, FILE_NAME),
        corrupt_df.withColumn("problem", F.lit("damaged")),
    ]
    return extracted_files, materialize(union_all(inspected_dfs), "checked")


def monitor_deliveries(
    raw_daily: DataFrame, schedule: StreamConfig, counts: Table
) -> StreamingQuery:
    """Maintain counts of invalid, future-dated, late and on-time raw rows per landing day.

    No watermark is set, so late rows are always counted. State is one row per day.
    """
    delay_days = F.datediff("landing_day", REPORT_DATE)
    category = (
        F.when(F.col(FUND).isNull(), "n_bad_key")
        .when(F.col(REPORT_DATE).isNull(), "n_bad_date")
        .when(delay_days < 0, "n_future")
        .when(delay_days > ON_TIME_DAYS, "n_late")
        .otherwise("n_on_time")
    )
    categories = ("n_bad_key", "n_bad_date", "n_future", "n_late", "n_on_time")
    counts_df = (
        parse_daily_keys(raw_daily)
        .withColumn("landing_day", F.to_date("landed_at"))
        .withColumn("kind", category)
        .groupBy("landing_day")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(F.col("kind") == name).alias(name) for name in categories),
            F.max(F.when(F.col("kind").isin("n_late", "n_on_time"), delay_days)).alias(
                "max_delay_days"
            ),
        )
    )
    # Limit shuffle partitions: each gets its own state store, and a cluster has thousands of them.
    with session_setting(
        counts_df.sparkSession, "spark.sql.shuffle.partitions", DAY_STATE_STORES
    ):
        return schedule.start(
            counts_df,
            lambda batch: upsert(counts, batch.rows, ["landing_day"]),
            "update",
        )
