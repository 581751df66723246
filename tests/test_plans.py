"""Tests for physical plan properties that affect scalability."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundlake.analytics.quotes import find_stale_quotes
from fundlake.operators.joins import filter_existing_keys
from fundlake.plans import reports
from fundlake.plans.load import read_facts_for_months
from fundlake.queries.catalog import get_all_queries
from fundlake.queries.snapshot import Snapshot
from fundlake.settings import HOT_KEY_ROWS, SLICE_ROWS
from tests.builders import A, day, lake_daily, make_report

# Query name -> expected (scan count, shuffle count).
PLAN_SHAPES = {
    "clean_registry_rows": (1, 1),
    "clean_daily_rows": (1, 1),
    "repair_raw_values": (1, 0),
    "zeroed_measures_audit": (1, 1),
    "daily_returns_report": (2, 1),
    "drawdown_report": (1, 2),
    "max_drawdown_per_fund": (1, 2),
    "monthly_fund_returns": (1, 2),
    "rolling_volatility": (1, 2),
    "fund_risk_profile": (1, 2),
    "redemption_streaks": (1, 2),
}
# Expected counts with a hot key (fact table scans only). Most shuffles carry slice boundary rows.
HOT_KEY_PLAN_SHAPES = {"daily_returns_report": (2, 4), "drawdown_report": (3, 9)}
N_ROWS = 60_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure):
    """Disable partition coalescing and return facts where half the rows share one fund and date."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_id = F.col("id")
    is_hot = row_id % 2 == 0
    return spark.range(N_ROWS, numPartitions=8).select(
        row_id.alias("informe_id"),
        F.when(is_hot, 0).otherwise(row_id % 1000).cast("string").alias("cnpj_fundo"),
        F.lit(day(1)).alias("dt_comptc"),
        row_id.cast("decimal(18,6)").alias("vl_quota"),
        row_id.cast("decimal(18,2)").alias("capt_liquida_dia"),
    )


@pytest.fixture
def funds(spark):
    key = F.col("id").cast("string")
    return spark.range(1000).withColumns(
        {
            "fund_sk": F.col("id"),
            "cnpj_fundo": key,
            "denom_social": key,
            "is_current": F.lit(True),
        }
    )


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / N_ROWS


@pytest.mark.parametrize("name", PLAN_SHAPES)
def test_queries_stay_in_jvm_with_expected_scan_and_shuffle_counts(
    spark, data_dir, plan_of, name
):
    plan = plan_of(get_all_queries()[name](spark, data_dir))
    assert (
        plan.count("FileScan"),
        len(re.findall(r"\bExchange", plan)),
    ) == PLAN_SHAPES[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_stale_quotes_final_stage_has_one_sort_and_no_aggregation(skewed, plan_of):
    last_stage = plan_of(find_stale_quotes(skewed)).partition("Exchange")[0]
    assert "Window" in last_stage and "Aggregate" not in last_stage
    assert last_stage.count("Sort ") == 1


def test_returns_report_pushes_down_filter_and_prunes_columns(
    spark, data_dir, plan_of, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = plan_of(get_all_queries()["daily_returns_report"](spark, data_dir))
    assert "EqualTo(is_current,true)" in plan
    assert "vl_total" not in plan and "gestor" not in plan


def test_load_pushes_month_filters_down_to_fact_scan(
    spark, data_dir, plan_of, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    incoming_df = lake_daily(
        make_report(A, -200), make_report(A, -1), make_report(A, 1)
    )
    plan = plan_of(
        read_facts_for_months(Snapshot(spark, data_dir).warehouse(), incoming_df)
    )
    pushed_filters = plan.partition("PushedFilters")[2]
    bounds = re.findall(r"ThanOrEqual\(dt_comptc,([\d-]+)\)", pushed_filters)
    assert bounds == ["2023-06-01", "2023-06-30", "2023-12-01", "2024-01-31"]


@pytest.mark.parametrize("name", HOT_KEY_PLAN_SHAPES)
def test_hot_key_adds_fixed_number_of_scans_and_shuffles(
    spark, data_dir, plan_of, configure, name
):
    configure(HOT_KEY_ROWS.name, 1_000)
    df = get_all_queries()[name](spark, data_dir)
    df.collect()
    plan = plan_of(df).partition("== Initial Plan ==")[0]
    n_scans = len(re.findall(r"FileScan parquet \[[^\]]*dt_comptc", plan))
    assert (n_scans, len(re.findall(r"- Exchange", plan))) == HOT_KEY_PLAN_SHAPES[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("broadcast_bytes", [10 << 20, -1])
def test_reports_distribute_hot_key_across_partitions(
    skewed, funds, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    configure(HOT_KEY_ROWS.name, 2_000)
    configure(SLICE_ROWS.name, 512)
    assert largest_task_share(reports.build_returns_report(skewed, funds)) < 0.15
    assert largest_task_share(reports.compute_running_peaks(skewed)) < 0.15
    # All drawdowns are zero, so the sort must distribute tied rows across partitions.
    assert largest_task_share(reports.drawdown_report(skewed)) < 0.2


def test_hot_key_is_distributed_from_single_input_partition(skewed, funds, configure):
    configure(HOT_KEY_ROWS.name, 2_000)
    configure(SLICE_ROWS.name, 512)
    partitioned_df = skewed.repartition(8, "cnpj_fundo")
    assert (
        largest_task_share(reports.build_returns_report(partitioned_df, funds)) < 0.15
    )
    assert largest_task_share(reports.compute_running_peaks(partitioned_df)) < 0.15


def test_salted_join_preserves_rows_and_distributes_hot_key(skewed, funds, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_KEY_ROWS.name, 2_000)
    joined_df = reports.find_hot_funds(skewed).join(
        skewed, funds.where("fund_sk < 500"), "left"
    )
    assert tuple(joined_df.agg(F.count("*"), F.count("fund_sk")).first()) == (
        N_ROWS,
        0.75 * N_ROWS,
    )
    assert largest_task_share(joined_df) < 0.2


def test_hot_key_is_split_when_dimension_is_too_large_to_broadcast(
    skewed, funds, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    assert (
        largest_task_share(filter_existing_keys(skewed, funds, ["cnpj_fundo"])) < 0.15
    )
