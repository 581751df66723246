"""Tests that warehouse loads and corrections are atomic and idempotent."""

from datetime import date

import pytest

from fundlake.plans import corrections, load
from fundlake.plans.drill import load_with_injected_failures
from fundlake.plans.lake import Lake
from fundlake.plans.quarantine import load_or_quarantine, replay_unknown_funds
from fundlake.plans.versions import merge_versions
from fundlake.queries.warehouse import load_lake_into_database
from fundlake.queries.warehouse_sql import FUNDS_LOADED_INTO_DATABASE
from fundlake.schemas import NOT_INFORMED
from tests.builders import (
    A,
    B,
    C,
    day,
    facts,
    fund,
    lake_daily,
    raw_daily,
    registry,
    make_report,
    stop,
)
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows

TOO_LARGE = 10**13


@pytest.fixture
def stocked(warehouse):
    """Return a warehouse seeded with fund A, one January report and one February report."""
    load.load_funds(warehouse, registry(fund(A)), day(1))
    warehouse.facts.append(facts(make_report(A, 2), make_report(A, 40)))
    return warehouse


def make_lake(root_dir, funds, reports):
    lake = Lake.at(str(root_dir))
    registry(*funds).write.parquet(lake.registry)
    lake_daily(*reports).write.parquet(lake.daily)
    return lake


def collect_share_prices(warehouse):
    return collect_sorted_rows(
        warehouse.facts.read(), "cnpj_fundo", "dt_comptc", "vl_quota"
    )


def test_load_skips_existing_rows_and_unknown_funds(stocked, tmp_path):
    funds = [fund(A, "RENAMED"), fund(B, sg_uf=NOT_INFORMED)]
    duplicates = [
        make_report(B, 2, 8, file_name="b.csv"),
        make_report(B, 2, 9, file_name="a.csv"),
    ]
    lake = make_lake(
        tmp_path, funds, [make_report(A, 2, 7), make_report(C, 2), *duplicates]
    )

    def run_load():
        load_stats = load.load_warehouse(lake, stocked).collect()
        return [(row.rows_added, row.status) for row in load_stats]

    assert run_load() == [(1, "loaded"), (366, "loaded"), (2, "loaded")]
    assert run_load() == [(0, "unchanged")] * 3
    assert collect_sorted_rows(stocked.funds.read(), "denom_social", "sg_uf") == [
        ("FUND", "ND"),
        ("FUND", "x"),
    ]
    prices_by_id = collect_sorted_rows(stocked.facts.read(), "informe_id", "vl_quota")
    assert [price for _, price in prices_by_id] == [1, 1, 9, 8]


def test_rejected_load_writes_no_rows_and_skips_remaining_tables(warehouse, tmp_path):
    lake = make_lake(tmp_path, [fund(A), fund(B, "x" * 256)], [make_report(A, 1)])
    load_stats = load.load_warehouse(lake, warehouse).collect()
    assert [row.status for row in load_stats] == ["refused", "skipped", "skipped"]
    assert {row.rows_after for row in load_stats} == {0}


def test_single_overflow_rejects_entire_fact_batch(stocked):
    result = load.load_facts(
        stocked, lake_daily(make_report(A, 3), make_report(A, 4, TOO_LARGE))
    )
    assert result.status == "refused"
    assert [
        (violation.rule, violation.column_name) for violation in result.violations
    ] == [("range", "vl_quota")]
    assert stocked.facts.read().count() == 2


def test_plain_append_allows_duplicates_and_continues_id_sequence(stocked):
    for _ in range(2):
        load.load_facts(
            stocked, lake_daily(make_report(A, 2), make_report(C, 2)), skip_stored=False
        )
    assert collect_sorted_rows(stocked.facts.read(), "informe_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_uncommitted_files_from_interrupted_append_are_ignored(
    spark, warehouse, tmp_path
):
    lake = make_lake(tmp_path, [fund(A)], [make_report(A, 1), make_report(A, 20)])
    recovered_warehouse = load_with_injected_failures(
        spark, lake, warehouse.root, day(1)
    )
    assert collect_share_prices(recovered_warehouse) == [
        (A, day(1), 1),
        (A, day(20), 1),
    ]
    all_files_df = spark.read.parquet(
        f"{recovered_warehouse.facts.path}/data", recursiveFileLookup=True
    )
    assert all_files_df.count() == 3


def test_restatement_upsert_preserves_ids_and_is_idempotent(stocked):
    restated_df = lake_daily(
        make_report(A, 40, 5), make_report(A, 41, 6), make_report(A, 42, TOO_LARGE)
    )
    january_files = stocked.facts.read([day(1)]).inputFiles()
    merged_rows = collect_sorted_rows(
        corrections.upsert_reports(stocked, restated_df), "informe_id", "action"
    )
    assert merged_rows[:2] == [(1, "kept"), (2, "updated")]
    assert [action for _, action in merged_rows[2:]] == ["inserted"]
    assert (
        collect_sorted_rows(corrections.upsert_reports(stocked, restated_df), "action")
        == [("kept",)] * 3
    )
    assert stocked.facts.read([day(1)]).inputFiles() == january_files


def test_reload_month_uses_only_valid_rows(stocked):
    original_prices = collect_share_prices(stocked)
    for invalid_report in (
        make_report(A, 3),
        make_report(C, 41),
        make_report(A, 41, TOO_LARGE),
    ):
        corrections.reload_month(stocked, lake_daily(invalid_report), day(45))
    assert collect_share_prices(stocked) == original_prices

    for _ in range(2):
        corrections.reload_month(
            stocked, lake_daily(make_report(A, 3), make_report(A, 60, 5)), day(45)
        )
        assert collect_share_prices(stocked) == [(A, day(2), 1), (A, day(60), 5)]


def test_compaction_retry_does_not_duplicate_archived_rows(stocked, monkeypatch):
    stocked.facts.append(facts(make_report(A, 2, None, informe_id=3)))
    archive = stocked.side_table("archive")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stocked.facts, "write_files", stop)
        corrections.compact_facts(stocked, archive)
    for _ in range(2):
        corrections.compact_facts(stocked, archive)
        assert collect_sorted_rows(stocked.facts.read(), "informe_id") == [(2,), (3,)]
        assert collect_sorted_rows(archive.read(), "informe_id") == [(1,)]


def test_raw_rows_are_loaded_or_quarantined_exactly_once_after_failure(
    stocked, monkeypatch
):
    outcomes = {
        ("junk", "2024-01-03", "1"): "bad_key",
        (A, "03/01/2024", "1"): "bad_date",
        (A, "2024-01-03", "junk"): "loaded",
        (A, "2024-01-03", "2"): "duplicate",
        (A, "2024-01-03", "3", "b.csv"): "loaded",
        (C, "2024-01-03", "1"): "unknown_fund",
        (A, "2024-01-02", "1"): "already_stored",
        (A, "2024-01-04", str(TOO_LARGE)): "overflow",
    }
    raw_df = raw_daily(*outcomes)
    quarantine = stocked.side_table("quarantine")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stocked.facts, "write_files", stop)
        load_or_quarantine(stocked, raw_df, quarantine, "week 1")

    for _ in range(2):
        classified_rows = collect_sorted_rows(
            load_or_quarantine(stocked, raw_df, quarantine, "week 1")
        )
        assert [row[-1] for row in classified_rows] == list(outcomes.values())
    assert [price for _, _, price in collect_share_prices(stocked)] == [1, 0, 3, 1]
    labeled_rows = [
        (*row, outcome, "week 1")
        for row, outcome in zip(collect_sorted_rows(raw_df), outcomes.values())
    ]
    assert_rows(quarantine.read(), [row for row in labeled_rows if "loaded" not in row])


def test_replay_loads_quarantined_rows_for_new_fund_after_failure(stocked, monkeypatch):
    raw_rows = [
        (B, "2024-01-03", "7"),
        (B, "2024-01-04", str(TOO_LARGE)),
        (C, "2024-01-03", "1"),
    ]
    quarantine = stocked.side_table("quarantine")
    load_or_quarantine(
        stocked, raw_daily(*raw_rows, (B, "2024-01-03", "8")), quarantine, "week 1"
    )
    load.load_funds(stocked, registry(fund(B)), day(5))
    original_insert = stocked.facts.insert
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            stocked.facts,
            "insert",
            lambda *args, **kwargs: stop(original_insert(*args, **kwargs)),
        )
        replay_unknown_funds(stocked, quarantine, "week 1")

    for _ in range(2):
        replay_unknown_funds(stocked, quarantine, "week 1")
        assert [price for _, _, price in collect_share_prices(stocked)] == [1, 1, 7]
        remaining_rows = collect_sorted_rows(quarantine.read(), "row_id", "outcome")
        assert remaining_rows == [
            (2, "overflow"),
            (3, "unknown_fund"),
            (4, "duplicate"),
        ]


def test_placeholder_fund_allows_fact_load_and_is_superseded_by_registry(warehouse):
    reports_df = lake_daily(make_report(A, 3), make_report(A, 2))
    load.add_placeholder_funds(warehouse, reports_df)
    assert load.load_facts(warehouse, reports_df).n_rows == 2

    columns = ("denom_social", "valid_from", "valid_to", "action")
    assert collect_sorted_rows(
        merge_versions(warehouse, registry(fund(A)), day(9)), *columns
    ) == [
        ("FUND", day(9), None, "opened"),
        (NOT_INFORMED, day(2), day(9), "closed"),
    ]
    rerun_df = merge_versions(warehouse, registry(fund(A)), day(10))
    assert collect_sorted_rows(rerun_df, "action") == [("kept",)] * 2


def test_lake_loads_directly_into_database(spark, data_dir):
    funds_df = load_lake_into_database(spark, data_dir)
    assert_matches_sql(
        funds_df.drop("fund_sk", "valid_from"), data_dir, FUNDS_LOADED_INTO_DATABASE
    )
    surrogate_keys, start_dates = zip(
        *collect_sorted_rows(funds_df, "fund_sk", "valid_from")
    )
    assert (
        len(set(surrogate_keys)) == len(surrogate_keys)
        and abs(max(start_dates) - date.today()).days <= 1
    )


def test_lookups_and_views_return_stored_rows(spark, stocked):
    daily_df = stocked.reports_of_day(day(40))
    assert collect_sorted_rows(daily_df, "informe_id") == [(2,)]
    assert all("2024-02-01" in path for path in daily_df.inputFiles())
    stocked.register_views()
    assert (
        spark.sql("FROM fact_informe_diario JOIN dim_fund USING (cnpj_fundo)").count()
        == 2
    )
