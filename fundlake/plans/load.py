"""Load the lake tables into the warehouse.

Each step inserts only missing rows, in a single atomic commit. Loads are therefore idempotent and
can be restarted after a failure at any point without losing or duplicating rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.columns import (
    drop_null_rows,
    normalize_headers,
    select_present,
    union_all,
)
from fundlake.operators.joins import filter_existing_keys, filter_new_keys
from fundlake.operators.quality import profile_keys
from fundlake.plans.calendar import DEFAULT_END, DEFAULT_START, load_calendar
from fundlake.plans.lake import Lake
from fundlake.plans.warehouse import LoadResult, Warehouse, WarehouseTable
from fundlake.schemas import (
    ATTRIBUTES,
    REPORT_DATE,
    FILE_NAME,
    FUND,
    MEASURES,
    FUND_NAME,
    UNKNOWN_STATE,
    NOT_INFORMED,
    STATE,
)
from fundlake.sources import storage
from fundlake.sources.parquet import read_parquet


def load_warehouse(
    lake: Lake,
    warehouse: Warehouse,
    as_of: date | None = None,
    calendar_range: tuple[date, date] = (DEFAULT_START, DEFAULT_END),
    skip_stored: bool = True,
) -> DataFrame:
    """Load funds, then the calendar, then facts, and return each table's row counts and status.

    Once a load is 'refused', the remaining tables are 'skipped'. A missing lake table is treated
    as empty.
    """
    spark = warehouse.spark

    def read_or_empty(path: str, table: WarehouseTable) -> DataFrame:
        return (
            read_parquet(spark, path)
            if storage.exists(spark, path)
            else table.no_rows()
        )

    steps = (
        lambda: load_funds(
            warehouse, read_or_empty(lake.registry, warehouse.funds), as_of
        ),
        lambda: load_calendar(warehouse, *calendar_range),
        lambda: load_facts(
            warehouse, read_or_empty(lake.daily, warehouse.facts), skip_stored
        ),
    )
    summaries, aborted = [], False
    for table, step in zip(warehouse.create().tables, steps, strict=True):
        result = LoadResult("skipped", table.no_rows()) if aborted else step()
        aborted = aborted or result.status == "refused"
        summaries.append(_summarize_load(table, result))
    return union_all(summaries)


def load_funds(
    warehouse: Warehouse, registry_df: DataFrame, as_of: date | None = None
) -> LoadResult:
    """Insert a current version for each fund in ``registry_df`` not yet in the dimension."""
    new_funds_df = filter_new_keys(
        to_dimension_attributes(registry_df), warehouse.funds.read(), [FUND]
    )
    return warehouse.funds.insert(mark_as_current(new_funds_df, as_of))


def add_placeholder_funds(
    warehouse: Warehouse, daily_df: DataFrame, *registry_dfs: DataFrame
) -> LoadResult:
    """Insert a placeholder for each reporting fund missing from the dimension and ``registry_dfs``.

    This lets facts load ahead of a late-arriving dimension row. The placeholder is valid from the
    fund's first report date. Once the fund appears in a registry,
    :func:`fundlake.plans.versions.merge_versions` replaces it.
    """
    reporting_funds_df = daily_df.groupBy(FUND).agg(
        F.min(REPORT_DATE).alias("valid_from")
    )
    unmatched_df = filter_new_keys(
        reporting_funds_df, union_all([warehouse.funds.read(), *registry_dfs]), [FUND]
    )
    return warehouse.funds.insert(
        unmatched_df.withColumns(
            {FUND_NAME: F.lit(NOT_INFORMED), "is_current": F.lit(True)}
        )
    )


def load_facts(
    warehouse: Warehouse, daily_df: DataFrame, skip_stored: bool = True
) -> LoadResult:
    """Insert reports for known funds, skipping fund and date keys already in the fact table.

    New reports that share a key are all inserted, with ids assigned in file name order. If
    ``skip_stored`` is false this is a plain append: existing facts are not read, and a rerun
    creates duplicates.
    """
    reports_df = select_present(
        normalize_headers(daily_df), [FUND, REPORT_DATE, *MEASURES, FILE_NAME]
    )
    reports_df = reports_df.withColumn(REPORT_DATE, F.col(REPORT_DATE).cast("date"))
    inserts_df = filter_existing_keys(reports_df, warehouse.funds.read(), [FUND])
    if skip_stored:
        inserts_df = filter_new_keys(
            inserts_df,
            read_facts_for_months(warehouse, reports_df),
            [FUND, REPORT_DATE],
        )
    return warehouse.facts.insert(
        inserts_df, tie_break=[FILE_NAME] if FILE_NAME in inserts_df.columns else []
    )


def read_facts_for_months(warehouse: Warehouse, reports_df: DataFrame) -> DataFrame:
    """Read only the fact partitions for the months present in ``reports_df``."""
    return warehouse.facts.read(
        warehouse.facts.partitions_of(drop_null_rows(reports_df, [REPORT_DATE]))
    )


def to_dimension_attributes(registry_df: DataFrame) -> DataFrame:
    """Select the fund dimension columns, mapping an unknown state to its two-letter placeholder."""
    df = select_present(normalize_headers(registry_df), [FUND, *ATTRIBUTES])
    return (
        df.replace(NOT_INFORMED, UNKNOWN_STATE, [STATE]) if STATE in df.columns else df
    )


def mark_as_current(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Mark rows as current versions, valid from ``as_of`` (today by default)."""
    return df.withColumns(
        {
            "valid_from": F.lit(as_of or date.today()),
            "valid_to": F.lit(None).cast("date"),
            "is_current": F.lit(True),
        }
    )


def _summarize_load(table: WarehouseTable, result: LoadResult) -> DataFrame:
    rows_added = F.lit(result.n_rows).cast("long")
    return profile_keys(table.read(), table.spec.business_key).select(
        F.lit(table.spec.name).alias("table_name"),
        (F.col("n_rows") - rows_added).alias("rows_before"),
        rows_added.alias("rows_added"),
        F.col("n_rows").alias("rows_after"),
        "n_keys",
        F.lit(result.status).alias("status"),
    )
