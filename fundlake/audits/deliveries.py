"""Audits of data quality issues in raw deliveries and the changes that cleaning applies silently."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.numbers import is_number, total, try_number
from fundlake.functions.text import clean_key, null_if_token
from fundlake.operators.columns import union_all
from fundlake.operators.constraints import check_constraints
from fundlake.operators.quality import validate
from fundlake.plans import cleaning
from fundlake.plans.load import to_dimension_attributes
from fundlake.plans.processing import inspect_files, registry_files
from fundlake.schemas import (
    ATTRIBUTES,
    REPORT_DATE,
    DIM_FUND,
    EXTRACT_DATE,
    FACT,
    FILE_NAME,
    REPORTED_MEASURES,
    FUND,
    MEASURES,
    NET_ASSETS,
    NET_FLOW,
    SHARE_PRICE,
    ROW_ID,
)
from fundlake.sources.delimited import DelimitedFiles
from fundlake.sources.quoting import SEPARATOR


def file_layouts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report each CSV file's header, key column, record counts and any error blocking processing.

    Files that do not match the registry naming pattern are treated as daily files.
    """
    registry = registry_files(spark, raw_dir)
    all_csv = DelimitedFiles(spark, raw_dir, "*.csv")
    daily = all_csv.only(all_csv.sizes.keys() - registry.sizes.keys())
    layouts = inspect_files(registry, cleaning.REGISTRY_LAYOUT).unionByName(
        inspect_files(daily, cleaning.DAILY_LAYOUT)
    )
    header = F.array_join("header", SEPARATOR).alias("header")
    return layouts.select(
        FILE_NAME, header, "key_column", "n_records", "n_short", "n_long", "problem"
    )


def evaluate_quality_gates(
    registries: Mapping[str, DataFrame],
    dailies: Mapping[str, DataFrame],
    extracts: DataFrame,
) -> DataFrame:
    """Run the pre-write quality checks on each named dataset and each dated registry extract."""
    dataset_results = [
        validate(df, FUND, unique).withColumn("dataset", F.lit(name))
        for datasets, unique in ((registries, True), (dailies, False))
        for name, df in datasets.items()
    ]
    extract_results = validate(
        extracts, FUND, unique=True, per=[EXTRACT_DATE]
    ).withColumn(
        "dataset", F.concat(F.lit("extract_"), F.col(EXTRACT_DATE).cast("string"))
    )
    return union_all([*dataset_results, extract_results]).select(
        "dataset", "n_rows", "null_keys", "duplicate_keys", "passed", "reason"
    )


def count_rows_by_stage(raw_registry: DataFrame, raw_daily: DataFrame) -> DataFrame:
    """Count each dataset's rows remaining after each cleaning and load stage, in a single pass."""
    registry_counts = raw_registry.groupBy(clean_key(F.col(FUND)).alias(FUND)).agg(
        F.count("*").alias("registry_rows")
    )
    has_valid_date = F.col(REPORT_DATE).isNotNull()
    daily_counts = (
        cleaning.parse_daily_keys(raw_daily)
        .groupBy(FILE_NAME, FUND, REPORT_DATE)
        .agg(F.count("*").alias("daily_rows"), F.count(REPORT_DATE).alias("dated_rows"))
        .select(
            FUND,
            "daily_rows",
            "dated_rows",
            has_valid_date.cast("long").alias("reports"),
        )
    )
    count_columns = ("registry_rows", "daily_rows", "dated_rows", "reports")
    sums = [F.sum(name).alias(name) for name in count_columns]
    fund_counts = union_all([registry_counts, daily_counts]).groupBy(FUND).agg(*sums)

    has_valid_key = F.col(FUND).isNotNull()
    is_registered = has_valid_key & F.col("registry_rows").isNotNull()
    stages = {
        ("registry", "read"): F.col("registry_rows"),
        ("registry", "valid_key"): F.when(has_valid_key, F.col("registry_rows")),
        ("registry", "deduplicated"): F.when(is_registered, 1),
        ("daily", "read"): F.col("daily_rows"),
        ("daily", "valid_key"): F.when(has_valid_key, F.col("daily_rows")),
        ("daily", "valid_date"): F.when(has_valid_key, F.col("dated_rows")),
        ("daily", "deduplicated"): F.when(has_valid_key, F.col("reports")),
        ("daily", "known_fund"): F.when(is_registered, F.col("reports")),
    }
    totals = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(stage).alias("stage"),
            total(row_count, "long").alias("n_rows"),
        )
        for (dataset, stage), row_count in stages.items()
    ]
    return fund_counts.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def find_registry_conflicts(raw_registry: DataFrame) -> DataFrame:
    """Find fund attributes where duplicate records conflict with the first (retained) record."""
    variants = (
        cleaning.nullify_missing_markers(cleaning.parse_registry_keys(raw_registry))
        .where("is_valid")
        .unpivot([FUND, ROW_ID], list(ATTRIBUTES), "attribute", "value")
        .groupBy(FUND, "attribute", "value")
        .agg(F.count("*").alias("copies"), F.min(ROW_ID).alias(ROW_ID))
    )
    summary = variants.groupBy(FUND, "attribute").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_values"),
        F.min_by("value", ROW_ID).alias("kept_value"),
        (F.sum("copies") - F.min_by("copies", ROW_ID)).alias("n_differing"),
    )
    return summary.where(F.col("n_values") > 1)


def count_zeroed_measures(raw_daily: DataFrame) -> DataFrame:
    """Count the values that cleaning coerces to zero, by file, measure and reason."""
    text, value = F.col("text"), F.col("value")
    category = (
        F.when(value != 0, "n_usable")
        .when(value == 0, "n_zero")
        .when(null_if_token(text).isNull(), "n_missing")
        .when(is_number(text), "n_too_large")
        .otherwise("n_unparsable")
    )
    categories = ("n_missing", "n_unparsable", "n_too_large", "n_zero", "n_usable")
    return (
        raw_daily.unpivot(FILE_NAME, list(REPORTED_MEASURES), "measure", "text")
        .withColumn("value", try_number(text))
        .withColumn("kind", category)
        .groupBy(FILE_NAME, "measure")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(F.col("kind") == name).alias(name) for name in categories),
        )
    )


def find_constraint_violations(
    raw_registry: DataFrame, raw_daily: DataFrame
) -> DataFrame:
    """Count cleaned values violating warehouse length or range limits, per attribute and measure."""
    funds = to_dimension_attributes(cleaning.clean_registry(raw_registry))
    checks = union_all(
        check_constraints(df, spec).withColumn("table_name", F.lit(spec.name))
        for df, spec in ((funds, DIM_FUND), (cleaning.clean_daily(raw_daily), FACT))
    )
    is_size_check = F.col("rule").isin("length", "range") & (
        F.col("column_name") != FUND
    )
    return checks.where(is_size_check).select(
        "table_name",
        "column_name",
        "n_checked",
        "n_violations",
        F.col("first_key").alias("first_fund"),
        (F.sum("n_violations").over(Window.partitionBy("table_name")) == 0).alias(
            "load_allowed"
        ),
    )


def find_restatements(daily: DataFrame) -> DataFrame:
    """Find lake reports that appear in multiple files, with the change from first to last file."""
    variants = daily.groupBy(FUND, REPORT_DATE, *MEASURES).agg(
        F.count("*").alias("copies"),
        F.min(FILE_NAME).alias("earliest"),
        F.max(FILE_NAME).alias("latest"),
    )
    change_columns = {
        "quote_change": SHARE_PRICE,
        "assets_change": NET_ASSETS,
        "net_flow_change": NET_FLOW,
    }
    summary = variants.groupBy(FUND, REPORT_DATE).agg(
        F.sum("copies").alias("n_files"),
        F.min("earliest").alias("first_file"),
        F.max("latest").alias("last_file"),
        F.count("*").alias("n_variants"),
        *(
            (F.max_by(measure, "latest") - F.min_by(measure, "earliest"))
            .cast("decimal(32,12)")
            .alias(name)
            for name, measure in change_columns.items()
        ),
    )
    return summary.where(F.col("n_files") > 1)
