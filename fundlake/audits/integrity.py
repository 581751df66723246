"""Warehouse integrity checks and lake-to-warehouse reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import month_start
from fundlake.functions.numbers import total
from fundlake.operators.constraints import round_to_scale
from fundlake.operators.dedup import keep_last
from fundlake.operators.series import apply_over_series, add_previous_value
from fundlake.operators.skew import HotKeys
from fundlake.schemas import (
    REPORT_DATE,
    FACT,
    FILE_NAME,
    FUND,
    MEASURES,
    MONEY_TOTAL,
    NET_FLOW,
    SHARE_PRICE,
    REPORT_ID,
    VERSION_ID,
)


def find_version_violations(funds: DataFrame) -> DataFrame:
    """Find funds without exactly one current SCD2 version, or with inconsistent periods or flags."""
    versions = funds.select(FUND, VERSION_ID, "valid_from", "valid_to", "is_current")
    with_previous = apply_over_series(
        versions.withColumn("end", F.struct("valid_to")),
        HotKeys.find(versions, FUND, VERSION_ID),
        "valid_from",
        lambda df, series: add_previous_value(df, series, "end", "previous"),
    )
    start = F.col("valid_from")
    end = F.col("valid_to")
    previous_end = F.col("previous.valid_to")
    has_previous = F.col("previous").isNotNull()
    violations = {
        "n_overlaps": has_previous & (previous_end.isNull() | (previous_end > start)),
        "n_gaps": previous_end < start,
        "n_reversed": end < start,
        "n_flag_conflicts": F.col("is_current") == end.isNotNull(),
    }
    violation_counts = with_previous.groupBy(FUND).agg(
        F.count("*").alias("n_versions"),
        F.count_if("is_current").alias("n_current"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return violation_counts.where(
        (F.col("n_current") != 1) | (F.greatest(*violations) > 0)
    )


def check_referential_integrity(
    facts: DataFrame, funds: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count facts with invalid fund or date references, and fund-date duplicates, per month."""
    calendar_dates = calendar.select(
        F.col("full_date").alias(REPORT_DATE), F.lit(True).alias("dated")
    )
    n_rows = F.col("rows")
    fund_months = (
        facts.groupBy(FUND, REPORT_DATE)
        .agg(F.count("*").alias("rows"))
        .join(calendar_dates.distinct(), REPORT_DATE, "left")
        .groupBy(FUND, month_start(REPORT_DATE).alias("month_start"))
        .agg(
            F.sum(n_rows).alias("rows"),
            F.sum(F.when(F.col("dated").isNull(), n_rows)).alias("undated"),
            F.count("*").alias("days"),
        )
    )
    version_counts = funds.groupBy(FUND).agg(F.count_if("is_current").alias("current"))
    n_current = F.col("current")
    return (
        fund_months.join(version_counts, FUND, "left")
        .groupBy("month_start")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            total(F.when(n_current.isNull(), n_rows), "long").alias("n_unknown_fund"),
            F.count_if(n_current.isNull()).alias("unknown_funds"),
            total(F.when(n_current == 0, n_rows), "long").alias("n_no_current"),
            total(F.when(n_current > 1, n_rows), "long").alias("n_many_current"),
            total("undated", "long").alias("n_unknown_date"),
            F.sum(n_rows - F.col("days")).alias("n_surplus"),
        )
    )


def reconcile(daily: DataFrame, facts: DataFrame) -> DataFrame:
    """Count funds per date whose latest report is lake-only, warehouse-only, equal or different.

    Lake values are rounded to the warehouse scale before comparison, as they are during a load.
    """
    rounded = [
        round_to_scale(F.col(name), FACT.schema[name].dataType).alias(name)
        for name in MEASURES
    ]
    lake_df = keep_last(
        daily.select(FUND, REPORT_DATE, *MEASURES, FILE_NAME),
        [FUND, REPORT_DATE],
        [FILE_NAME],
    )
    warehouse_df = keep_last(facts, [FUND, REPORT_DATE], [REPORT_ID])
    joined = lake_df.select(FUND, REPORT_DATE, F.struct(*rounded).alias("lake")).join(
        warehouse_df.select(FUND, REPORT_DATE, F.struct(*MEASURES).alias("stored")),
        [FUND, REPORT_DATE],
        "full",
    )
    lake, warehouse = F.col("lake"), F.col("stored")
    in_both = lake.isNotNull() & warehouse.isNotNull()
    measures_match = F.least(
        *(lake[name].eqNullSafe(warehouse[name]) for name in MEASURES)
    )
    net_flow_diff = F.zeroifnull(lake[NET_FLOW]) - F.zeroifnull(warehouse[NET_FLOW])
    return joined.groupBy(REPORT_DATE).agg(
        F.count_if(warehouse.isNull()).alias("n_lake_only"),
        F.count_if(lake.isNull()).alias("n_warehouse_only"),
        F.count_if(in_both & measures_match).alias("n_equal"),
        F.count_if(in_both & ~measures_match).alias("n_different"),
        total(net_flow_diff, "decimal(32,2)").alias("net_flow_gap"),
    )


def compute_fund_control_totals(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute control totals for each fund in either table, to detect missing or duplicate rows."""
    version_counts = funds.groupBy(FUND).agg(
        F.count("*").alias("n_versions"), F.count_if("is_current").alias("n_current")
    )
    fact_totals = facts.groupBy(FUND).agg(
        F.count("*").alias("n_facts"),
        F.count_distinct(REPORT_ID).alias("n_ids"),
        F.max(REPORT_DATE).alias("last_date"),
        F.sum(NET_FLOW).alias("net_flow"),
    )
    return version_counts.join(fact_totals, FUND, "full").na.fill(0)


def compute_monthly_control_totals(facts: DataFrame) -> DataFrame:
    """Compute monthly control totals for the fact table."""
    return facts.groupBy(month_start(REPORT_DATE).alias("month_start")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(REPORT_ID).alias("n_ids"),
        F.count_distinct(FUND).alias("n_funds"),
        total(NET_FLOW, MONEY_TOTAL).alias("net_flow"),
        total(SHARE_PRICE, "decimal(28,6)").alias("quote_sum"),
    )
