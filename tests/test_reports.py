"""Tests for the returns and drawdown reports: hand-computed examples and incremental refresh."""

import random
import threading
from decimal import Decimal
from functools import partial
from pathlib import Path

from fundlake.functions.dates import month_start
from fundlake.plans import corrections, refresh
from fundlake.plans.lake import Lake
from fundlake.plans.reports import drawdown_report, build_returns_report
from fundlake.plans.update import update_from_lake
from fundlake.plans.versions import merge_versions
from fundlake.settings import HOT_KEY_ROWS, SLICE_ROWS
from fundlake.sources.table import Table
from tests.builders import (
    A,
    B,
    C,
    day,
    facts,
    fund,
    lake_daily,
    registry,
    make_report,
    stop,
    make_fund_versions,
)
from tests.compare import assert_rows, collect_sorted_rows

# Inputs: day, quote, net flow. Expected outputs: return, flow moving average, peak, drawdown.
WORKED_EXAMPLE = [
    (2, 100, 1000, None, None, 100, "0"),
    (3, 110, 10, "10", "10", 110, "0"),
    (4, 99, 20, "-10", "15", 110, "-10"),
    (5, 0, 30, "-100", "20", 110, "-100"),
    (8, 99, 40, None, "25", 110, "-10"),
    (9, 121, 50, "22.2222", "30", 121, "0"),
    (10, 121, 60, "0", "35", 121, "0"),
    (11, 110, 70, "-9.0909", "40", 121, "-9.09"),
    (12, 132, -80, "20", "27.14", 132, "0"),
]


def list_month_files(table, month=""):
    paths = {path for path in table.read().inputFiles() if f"part={month}" in path}
    assert paths
    return paths


def make_example_facts():
    return facts(*(make_report(A, *row[:3]) for row in reversed(WORKED_EXAMPLE)))


def test_moving_average_excludes_first_flow(spark):
    expected = [
        (
            "FUND",
            A,
            day(day_num),
            quote,
            return_pct and Decimal(return_pct),
            Decimal(moving_avg),
        )
        for day_num, quote, _, return_pct, moving_avg, _, _ in WORKED_EXAMPLE[1:]
    ]
    assert_rows(
        build_returns_report(make_example_facts(), make_fund_versions(fund(A))),
        expected,
    )


def test_returns_report_joins_only_current_versions_and_fans_out_on_duplicates(spark):
    funds_df = make_fund_versions(
        fund(A, "OLD", is_current=False), fund(B, "ONE"), fund(B, "TWO")
    )
    facts_df = facts(
        *(
            make_report(key, day_num, flow=3 * day_num)
            for key in (A, B, C)
            for day_num in (1, 2, 3)
        )
    )
    actual = collect_sorted_rows(
        build_returns_report(facts_df, funds_df),
        "denom_social",
        "media_movel_captacao_7d",
    )
    assert actual == [("ONE", 6), ("ONE", 7), ("TWO", 6), ("TWO", Decimal("7.5"))]


def test_computes_peak_and_drawdown_for_every_fact(spark):
    expected = [
        (A, day(row[0]), row[1], row[5], Decimal(row[6])) for row in WORKED_EXAMPLE
    ]
    assert_rows(drawdown_report(make_example_facts()), expected)


def test_drawdowns_are_sorted_ascending_with_nulls_last(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    quotes = [None, 0, 10, 5, None, -10, 9]
    rows = drawdown_report(
        facts(*(make_report(A, *pair) for pair in enumerate(quotes)))
    ).collect()
    assert [row.drawdown_pct for row in rows] == [-200, -50, -10, 0, None, None, None]


def test_hot_key_slicing_preserves_returns_across_long_runs_of_null_quotes(
    spark, configure
):
    rng = random.Random(6)
    non_null_rates = [1, 0, 0.5, 0.02, 1, 0.1, 0, 0, 0.9, 0.5]
    facts_df = facts(
        *(
            make_report(
                A, rng.choice([1, 2, 2, 2]), i if rng.random() < rate else None, i
            )
            for block, rate in enumerate(non_null_rates)
            for i in range(100 * block, 100 * block + 100)
        )
    )
    funds_df = make_fund_versions(fund(A))
    expected = build_returns_report(facts_df, funds_df).collect()
    configure(HOT_KEY_ROWS.name, 10)
    for slice_rows in (4, 128):
        configure(SLICE_ROWS.name, slice_rows)
        assert_rows(build_returns_report(facts_df, funds_df), expected)


def test_incremental_refresh_matches_full_rebuild_and_preserves_older_months(
    spark, tmp_path
):
    daily_rows = [
        make_report(A, day_num, 100 + day_num % 7, day_num)
        for day_num in range(1, 90)
        if day_num != 70
    ]
    sparse_rows = [
        make_report(B, day_num, 50 - day_num % 9, day_num)
        for day_num in range(1, 90, 12)
    ]
    late_and_new_rows = [
        make_report(A, 70, 500, 9),
        make_report(B, 95, 1, 9),
        make_report(C, 95),
        make_report(C, 96),
    ]
    before_df = facts(*daily_rows, *sparse_rows)
    after_df = facts(*daily_rows, *sparse_rows, *late_and_new_rows)
    funds_df = make_fund_versions(fund(A), fund(B), fund(C))
    returns = refresh.ReportTable(spark, str(tmp_path / "returns"))
    drawdowns = refresh.ReportTable(spark, str(tmp_path / "drawdowns"))

    refresh.refresh_returns(returns, before_df, funds_df)
    refresh.refresh_drawdowns(drawdowns, before_df)
    january_files = list_month_files(returns, day(1))
    assert_rows(
        refresh.refresh_drawdowns(drawdowns, after_df),
        drawdown_report(after_df).collect(),
    )
    refreshed_df = refresh.refresh_returns(returns, after_df, funds_df)
    assert_rows(refreshed_df, build_returns_report(after_df, funds_df).collect())
    assert list_month_files(returns, day(1)) == january_files

    rerun_df = refresh.refresh_returns(returns, after_df, funds_df)
    assert sorted(rerun_df.inputFiles()) == sorted(refreshed_df.inputFiles())


def test_refresh_applies_explicit_restatements_and_deletions(spark, tmp_path):
    retained_rows = [
        make_report(A, 1, 10),
        make_report(A, 40, 900),
        make_report(A, 70, 9),
    ]
    drawdowns = refresh.ReportTable(spark, str(tmp_path))
    refresh.refresh_drawdowns(drawdowns, facts(*retained_rows, make_report(A, 100, 5)))

    retained_rows[1] = make_report(A, 40, 8)
    corrected_df = facts(retained_rows[1], make_report(A, 100))
    refreshed_df = refresh.refresh_drawdowns(
        drawdowns, facts(*retained_rows), corrected_df
    )
    assert collect_sorted_rows(refreshed_df, "drawdown_pct") == [(-20,), (-10,), (0,)]


def test_incremental_refresh_matches_full_rebuild_after_warehouse_changes(
    spark, warehouse, tmp_path
):
    returns = refresh.ReportTable(spark, str(tmp_path / "returns"))
    drawdowns = refresh.ReportTable(spark, str(tmp_path / "drawdowns"))

    def assert_refresh_matches_rebuild():
        facts_df = warehouse.facts.read()
        funds_df = warehouse.funds.read()
        expected = (
            build_returns_report(facts_df, funds_df).collect(),
            drawdown_report(facts_df).collect(),
        )
        assert_rows(refresh.follow_returns(returns, warehouse), expected[0])
        assert_rows(refresh.follow_drawdowns(drawdowns, warehouse), expected[1])

    warehouse.funds.append(
        make_fund_versions(fund(A), fund(B), fund(B), fund(C, is_current=False))
    )
    days = (1, 35, 35, 40, 70, 100)
    warehouse.facts.append(
        facts(
            *(
                make_report(key, day_num, 200 - day_num, day_num)
                for key in (A, B, C)
                for day_num in days
            )
        )
    )
    assert_refresh_matches_rebuild()
    # The reload deletes the first fact of A and C, which had no row in the returns report.
    corrections.reload_month(warehouse, lake_daily(make_report(B, 2, 500)), day(1))
    assert_refresh_matches_rebuild()
    merge_versions(
        warehouse, registry(fund(A), fund(B, classe="other"), fund(C)), day(101)
    )
    corrections.compact_facts(warehouse, warehouse.side_table("archive"))
    assert_refresh_matches_rebuild()


def test_late_arriving_fact_rewrites_only_changed_partitions(spark, tmp_path):
    keys = list("abcdefgh")
    existing_rows = [
        make_report(key, day_num, 100 + day_num, day_num)
        for key in keys
        for day_num in range(2, 150)
    ]
    before_df = facts(*existing_rows)
    after_df = facts(*existing_rows, make_report("a", 1, 130, 5))
    funds_df = make_fund_versions(*map(fund, keys))
    for name, refresh_report, expected_df in (
        (
            "returns",
            partial(refresh.refresh_returns, funds=funds_df),
            build_returns_report(after_df, funds_df),
        ),
        ("drawdowns", refresh.refresh_drawdowns, drawdown_report(after_df)),
    ):
        table = refresh.ReportTable(spark, str(tmp_path / name))
        refresh_report(table, before_df)
        original_files = list_month_files(table)
        assert_rows(refresh_report(table, after_df), expected_df.collect())
        assert (
            len(original_files) > 20
            and len(original_files - list_month_files(table)) == 1
        )


def test_refresh_does_not_read_facts_before_lookback_window(spark, tmp_path):
    fact_table = Table(spark, str(tmp_path / "seen"), month_start("dt_comptc"))
    returns = refresh.ReportTable(spark, str(tmp_path / "returns"))
    existing_rows = [make_report(A, i, i, i) for i in range(1, 120)]
    funds_df = make_fund_versions(fund(A), fund(B))
    refresh.refresh_returns(returns, fact_table.append(facts(*existing_rows)), funds_df)

    all_facts_df = facts(
        *existing_rows, make_report(A, 125), make_report(B, 125), make_report(B, 126)
    )
    new_df = fact_table.append(all_facts_df.where(f"informe_id > {len(existing_rows)}"))
    # Deliberately corrupt the January to March files so that reading them would fail.
    for path in (
        list_month_files(fact_table, day(1))
        | list_month_files(fact_table, day(32))
        | list_month_files(fact_table, day(61))
    ):
        Path(path.removeprefix("file:")).write_bytes(b"unreadable")
    refreshed_df = refresh.refresh_returns(returns, fact_table, funds_df, new=new_df)
    assert_rows(refreshed_df, build_returns_report(all_facts_df, funds_df).collect())


def test_dimension_changes_propagate_to_report_without_full_recompute(
    spark, warehouse, tmp_path, monkeypatch
):
    returns = refresh.ReportTable(spark, str(tmp_path / "returns"))
    warehouse.funds.append(
        make_fund_versions(fund(A, "OLD"), fund(B), fund(C), fund(C))
    )
    days = [*range(1, 10), *range(32, 42)]
    warehouse.facts.append(
        facts(*(make_report(key, i, i, i) for key in (A, B, C) for i in days))
    )
    refresh.follow_returns(returns, warehouse)
    merge_versions(
        warehouse, registry(fund(A, "BRIEF"), fund(B, classe="other")), day(50)
    )
    merge_versions(
        warehouse, registry(fund(A, "NEW"), fund(C, classe="other")), day(51)
    )
    corrections.upsert_reports(warehouse, lake_daily(make_report(A, 70, 5, 5)))
    expected = build_returns_report(
        warehouse.facts.read(), warehouse.funds.read()
    ).collect()

    recomputed_keys = []
    original_returns_rows = refresh.reports.returns_rows

    def spy_returns_rows(df, funds):
        recomputed_keys.extend(collect_sorted_rows(df, "cnpj_fundo", "dt_comptc"))
        return original_returns_rows(df, funds)

    monkeypatch.setattr(refresh.reports, "returns_rows", spy_returns_rows)
    # Every stale partition contains a change, so none needs to be diffed.
    monkeypatch.setattr(refresh, "_differing", stop)
    assert_rows(refresh.follow_returns(returns, warehouse), expected)
    # A needs February as the lookback for its new fact, and C's rows are no longer duplicated.
    assert recomputed_keys == [(A, day(i)) for i in (*range(32, 42), 70)] + [
        (C, day(i)) for i in days
    ]


def test_reports_are_refreshed_concurrently(warehouse, monkeypatch):
    barrier = threading.Barrier(2, timeout=10)
    for name in ("follow_returns", "follow_drawdowns"):
        monkeypatch.setattr(refresh, name, lambda *_: barrier.wait())
    assert sorted(refresh.refresh_reports(warehouse).values()) == [0, 1]


def test_update_from_lake_is_idempotent(spark, warehouse, tmp_path):
    warehouse.funds.append(make_fund_versions(fund(A, "OLD")))
    warehouse.facts.append(
        facts(make_report(A, 1, 10), make_report(A, 2, 40), make_report(A, 40, 20))
    )
    lake = Lake.at(str(tmp_path))
    reports_dir = str(tmp_path / "reports")
    refresh.refresh_reports(warehouse, reports_dir)
    registry(fund(A, "NEW"), fund(B)).write.parquet(lake.registry)
    lake_daily(make_report(A, 2, 5), make_report(B, 3, 7)).write.parquet(lake.daily)

    def update_and_verify():
        results = update_from_lake(lake, warehouse, reports_dir, day(50))
        assert collect_sorted_rows(
            results.returns, "denom_social", "retorno_diario_pct"
        ) == [
            ("NEW", -50),
            ("NEW", 300),
        ]
        assert collect_sorted_rows(results.drawdowns, "drawdown_pct") == [
            (-50,),
            (0,),
            (0,),
            (0,),
        ]
        return set(collect_sorted_rows(results.volumes)), sorted(
            tmp_path.rglob("*.json")
        )

    row_counts, commit_markers = update_and_verify()
    assert {
        ("facts", "updated", 1),
        ("facts", "inserted", 1),
        ("calendar", "added", 40),
    } < row_counts
    assert update_and_verify()[1] == commit_markers


def test_withdrawn_fact_id_is_not_reused(spark, warehouse, tmp_path):
    drawdowns = refresh.ReportTable(spark, str(tmp_path / "drawdowns"))
    warehouse.funds.append(make_fund_versions(fund(A)))
    warehouse.facts.append(facts(make_report(A, 1, 10), make_report(A, 2, 20)))
    refresh.follow_drawdowns(drawdowns, warehouse)
    corrections.withdraw_reports(
        warehouse, facts(make_report(A, 2)), warehouse.side_table("archive")
    )
    refresh.follow_drawdowns(drawdowns, warehouse)
    corrections.upsert_reports(warehouse, lake_daily(make_report(A, 40, 5)))
    assert collect_sorted_rows(
        refresh.follow_drawdowns(drawdowns, warehouse), "drawdown_pct"
    ) == [(-50,), (0,)]
