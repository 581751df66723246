"""Test that audits and analytics detect injected patterns. All anomalies are synthetic."""

import random
from datetime import date

from pyspark.sql import functions as F

from fundlake.analytics import coverage, flows, growth, market, quotes, risk
from fundlake.audits import drift, timeliness
from fundlake.plans.subclasses import consolidate
from tests.builders import (
    A,
    B,
    C,
    day,
    facts,
    fund,
    make_price_series,
    raw_daily,
    make_report,
    make_fund_versions,
)
from tests.compare import assert_rows, collect_sorted_rows


def with_landed_at(df, landed_at):
    return df.withColumn("landed_at", F.lit(landed_at).cast("timestamp_ntz"))


def test_completeness_uses_first_arrival_per_fund(spark):
    early_df = raw_daily(
        (A, "2024-01-01", "10"), (A, "2024-01-01", "99"), (B, "2024-01-01", "20")
    )
    late_df = raw_daily(
        (A, "2024-01-01", "11"), (C, "2024-01-01", "5"), ("junk",), first_id=4
    )
    resent_df = raw_daily((B, "2024-01-01", "20"), first_id=7)
    raw_df = (
        with_landed_at(early_df, day(3))
        .union(with_landed_at(late_df, day(11)))
        .union(with_landed_at(resent_df, day(30)))
    )
    result_df = timeliness.compute_reporting_completeness(
        raw_df.withColumn("vl_patrim_liq", F.col("vl_quota"))
    )
    assert_rows(result_df, [(day(1), 3, 0, 2, 10, 10, 1, 35, 36)])


def test_completeness_milestones_exclude_future_dates_and_mistyped_years(spark):
    early_df = raw_daily((A, "2024-01-09"), (A, "2014-01-03"), (A, "2042-01-02"))
    raw_df = with_landed_at(early_df, day(8)).union(
        with_landed_at(raw_daily((B, "2024-01-09"), first_id=4), day(12))
    )
    result_df = timeliness.compute_reporting_completeness(raw_df).select(
        "n_misdated", "days_to_half", "days_to_all"
    )
    assert_rows(result_df, [(1, 3, 3), (1, None, None), (1, None, None)])


def test_proposes_year_corrections_only_for_plausible_typos(spark):
    raw_dates = [
        "2042-01-02",
        "2014-01-03",
        "2024-01-03",
        "2032-12-29",
        "1999-01-04",
        "2023-06-01",
    ]
    raw_df = with_landed_at(
        raw_daily(*((A, raw_date) for raw_date in raw_dates)), day(8)
    )
    assert collect_sorted_rows(
        timeliness.find_mistyped_years(raw_df), "row_id", "proposed", "fills_gap"
    ) == [
        (1, day(2), True),
        (2, day(3), False),
        (4, date(2023, 12, 29), True),
    ]


def test_file_reported_in_thousands_has_maximum_drift(spark):
    scale_by_file = {"a.csv": 1000, "b.csv": 1000, "c.csv": 1000, "thousands.csv": 1}
    raw_df = raw_daily(
        *(
            (A, "", str(n * scale), name)
            for name, scale in scale_by_file.items()
            for n in (2, 3)
        )
    )
    result_df = drift.compute_measure_drift(raw_df).where("measure = 'vl_quota'")
    assert_rows(
        result_df.select("drift", "band"), [(1.0, "1-digit"), *[(1 / 3, "4-digit")] * 3]
    )
    single_file_df = drift.compute_measure_drift(raw_df.where("file_name = 'a.csv'"))
    assert set(collect_sorted_rows(single_file_df, "drift")) == {(None,)}


def test_var_backtest_detects_understated_and_overstated_risk(spark):
    rng = random.Random(1)
    returns_by_fund = {
        A: [rng.gauss(0, 0.01) for _ in range(400)],
        B: [-0.05 if i % 8 == 0 else 0.005 for i in range(400)],
        C: [0.001] * 400,
    }
    facts_df = facts(
        *(
            row
            for key, returns in returns_by_fund.items()
            for row in make_price_series(key, returns)
        )
    )
    verdicts = collect_sorted_rows(
        risk.backtest_value_at_risk(facts_df), "cnpj_fundo", "verdict"
    )
    assert verdicts == [(A, "sound"), (B, "understated"), (C, "overstated")]


def test_survival_curves_censor_active_funds_despite_outlier_date(spark):
    lifetimes = [(1, 11), (1, 51), (80, 100), (1, 100), (1, 7000)]
    facts_df = facts(
        *(
            make_report(str(key), day_no)
            for key, lifetime in enumerate(lifetimes)
            for day_no in lifetime
        )
    )
    result_df = coverage.compute_survival_curves(facts_df, make_fund_versions()).drop(
        "classe"
    )
    assert_rows(result_df, [(10, 5, 1, 4 / 5), (50, 3, 1, 4 / 5 * 2 / 3)])


def test_survival_curves_count_closures_when_most_funds_have_closed(spark):
    end_days = [101, 101, 101, 1001, 1001]
    facts_df = facts(
        *(
            make_report(str(key), day_no)
            for key, end_day in enumerate(end_days)
            for day_no in (1, end_day)
        )
    )
    assert_rows(
        coverage.compute_survival_curves(facts_df, make_fund_versions()).drop("classe"),
        [(100, 5, 3, 0.4)],
    )
    assert_rows(
        coverage.compute_survival_curves(
            facts_df, make_fund_versions(), as_of=day(120)
        ),
        [],
    )


def test_asset_bridge_treats_missing_month_as_exit_and_reentry(spark):
    history = [(5, 0, 100), (65, 0, 100), (95, 30, 150)]
    facts_df = facts(
        *(
            make_report(A, day_no, flow=flow, vl_patrim_liq=assets)
            for day_no, flow, assets in history
        )
    )
    assert collect_sorted_rows(
        growth.build_asset_bridge(facts_df, make_fund_versions()).drop("classe")
    ) == [
        (day(1), 1, 0, 100, 0, 0, 0, 100),
        (day(32), 0, 100, 0, 100, 0, 0, 0),
        (day(61), 1, 0, 100, 0, 0, 0, 100),
        (day(92), 1, 100, 0, 0, 30, 20, 150),
    ]


def test_stale_quotes_include_net_flow_and_next_price_change(spark):
    prices = [9, *[10] * 5, *[12] * 4, *[8] * 6]
    facts_df = facts(
        *(make_report(A, day_no, price, 2) for day_no, price in enumerate(prices, 1))
    )
    expected = [
        (A, 10, day(2), day(6), 5, 10, 20),
        (A, 8, day(11), day(16), 6, 12, None),
    ]
    assert_rows(quotes.find_stale_quotes(facts_df), expected)


def test_stale_quote_runs_of_any_length_sum_only_their_own_flows(spark):
    quotes_and_flows = [
        (9, 7),
        (10, None),
        (10, 3),
        (0, 50),
        (10, 4),
        (9, 1),
        (10, None),
        (10, None),
    ]
    facts_df = facts(
        *(
            make_report(A, day_no, *pair)
            for day_no, pair in enumerate(quotes_and_flows, 1)
        ),
        make_report(B, 9, 10, 5)
    )
    expected_long_runs = [
        (A, 10, day(2), day(5), 3, 7, -10),
        (A, 10, day(7), day(8), 2, 0, None),
    ]
    assert_rows(quotes.find_stale_quotes(facts_df, min_reports=2), expected_long_runs)
    all_runs_df = quotes.find_stale_quotes(facts_df, min_reports=1).select(
        "end_date", "n_reports", "net_flow"
    )
    expected_runs = [(1, 1, 7), (5, 3, 7), (6, 1, 1), (8, 2, 0), (9, 1, 5)]
    assert_rows(
        all_runs_df,
        [(day(day_no), n_reports, flow) for day_no, n_reports, flow in expected_runs],
    )


def test_flags_only_power_of_ten_spikes_as_misplaced_decimals(spark):
    prices = [10, 10, 1100, 10, 10, 10, 30, 10, 10, 10, "0.9", 10, 10]
    facts_df = facts(
        *(make_report(A, day_no, price) for day_no, price in enumerate(prices, 1))
    )
    result_df = quotes.find_misplaced_decimals(facts_df).select(
        "informe_id", "power", "repaired_quote"
    )
    assert_rows(result_df, [(3, 2, 11.0), (11, -1, 9.0)])


def test_performance_persistence_captures_rank_reversal_and_inflows(spark):
    prices_by_fund = {
        "a": (140, 140),
        "b": (130, 143),
        "c": (120, 144),
        "d": (110, 143),
    }
    facts_df = facts(
        *(
            make_report(key, day_no, price, 25 * (key == "a"), vl_patrim_liq=100)
            for key, prices in prices_by_fund.items()
            for day_no, price in zip((5, 35, 65), (100, *prices))
        )
    )
    assert collect_sorted_rows(
        growth.compute_performance_persistence(facts_df, make_fund_versions()).drop(
            "classe", "n_cases"
        )
    ) == [
        (1, 0, 0, 0, 1, 25),
        (2, 0, 0, 1, 0, 0),
        (3, 0, 1, 0, 0, 0),
        (4, 1, 0, 0, 0, 0),
    ]


def test_redemption_stress_scales_worst_30_day_outflow_to_latest_assets(spark):
    history = [(1, 0, 100), (10, -10, 90), (31, -15, 75), (32, 5, 80), (90, -20, 400)]
    reports = (
        make_report(A, day_no, flow=flow, vl_patrim_liq=assets)
        for day_no, flow, assets in history
    )
    facts_df = facts(
        *reports,
        *(make_report(B, day_no, flow=1, vl_patrim_liq=9) for day_no in (1, 2))
    )
    assert_rows(
        flows.compute_redemption_stress(facts_df),
        [(A, day(1), 100, -25, 0.25, 400, 100.0)],
    )


def test_consolidate_aggregates_latest_delivery_per_subclass(spark):
    rows = [
        ("S1", "2", "9", 1),
        ("S1", "2", "100", 2),
        ("S1", "7", "7", 2),
        ("S2", "5", "50", 1),
    ]
    raw_df = with_landed_at(
        raw_daily(*((A, "2024-01-01", quote) for _, quote, _, _ in rows)), day(2)
    )
    subclass, _, assets, file_name = (
        F.lit(list(v))[F.col("row_id") - 1] for v in zip(*rows)
    )
    raw_df = raw_df.withColumns(
        {"id_subclasse": subclass, "vl_patrim_liq": assets, "file_name": file_name}
    )
    result_df = consolidate(raw_df).select(
        "n_subclasses", "vl_patrim_liq", "blended_quote"
    )
    assert_rows(result_df, [(2, 150, 150 / (100 / 2 + 50 / 5))])


def test_concentration_uses_point_in_time_manager(spark):
    funds_df = make_fund_versions(
        fund(A, gestor="ONE"),
        fund(B, gestor="TWO", valid_to=day(32), is_current=False),
        fund(B, gestor="ONE", valid_from=day(32)),
    )
    assets_by_fund = {A: 1, B: 3, C: 100}
    facts_df = facts(
        *(
            make_report(key, day_no, vl_patrim_liq=assets_by_fund[key])
            for key in assets_by_fund
            for day_no in (31, 32)
        )
    )
    assert_rows(
        market.compute_manager_concentration(facts_df, funds_df).drop("classe"),
        [(day(1), 2, 4, 10 / 16, "TWO", 0.75), (day(32), 1, 4, 1.0, "ONE", 1.0)],
    )
