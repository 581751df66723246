"""Compare sketches, searches and solvers with brute force on stored tables and edge cases."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.analytics import risk, similarity, sketches
from fundlake.analytics.money_weighted import compute_money_weighted_growth
from fundlake.analytics.spellings import resolve_spellings
from fundlake.queries import analytics
from fundlake.queries.common_sql import CLASS, CURRENT_FUNDS, DAILY, RETURNS
from fundlake.queries.snapshot import Snapshot
from fundlake.schemas import NOT_INFORMED
from fundlake.settings import TILE_ROWS
from tests import plain_python as plain
from tests.builders import (
    A,
    B,
    C,
    day,
    facts,
    fund,
    make_price_series,
    make_report,
    make_df,
    make_fund_versions,
)
from tests.compare import assert_rows, run_duckdb, collect_sorted_rows
from tests.series_by_hand import query_duckdb_as_pandas, unit_vectors


def test_approx_fund_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    period_starts = {
        grain: f"date_trunc('{grain}', dt_comptc)::DATE"
        for grain in ("day", "month", "quarter")
    } | {"all": "(SELECT min(dt_comptc) FROM fact_informe_diario)"}
    sql = " UNION ALL ".join(
        f"SELECT '{grain}', {start}, count(*), count(DISTINCT cnpj_fundo) "
        "FROM fact_informe_diario GROUP BY 2"
        for grain, start in period_starts.items()
    )
    estimates = collect_sorted_rows(analytics.approx_reporting_funds(spark, data_dir))
    for actual, exact in zip(
        estimates, sorted(run_duckdb(data_dir, sql).fetchall()), strict=True
    ):
        assert actual == (*exact[:3], pytest.approx(exact[3], rel=0.05, abs=2))


def test_approx_fund_counts_ignore_duplicates_above_sketch_size(spark):
    def estimate_fund_count(df):
        estimates_df = sketches.estimate_reporting_funds(
            sketches.build_daily_fund_sketches(df)
        )
        return estimates_df.where("grain = 'all'").first().approx_funds

    reports_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("cnpj_fundo"), F.lit(day(1)).alias("dt_comptc")
    )
    assert estimate_fund_count(reports_df) == pytest.approx(200_000, rel=0.03)
    assert estimate_fund_count(
        reports_df.union(reports_df).repartition(3)
    ) == estimate_fund_count(reports_df)


def test_return_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""
        WITH {RETURNS}, {CURRENT_FUNDS}
        SELECT {CLASS}, date_trunc('month', dt_comptc)::DATE, list_sort(list(daily_return))
        FROM all_returns LEFT JOIN current_funds USING (cnpj_fundo) GROUP BY 1, 2"""
    groups = sorted(run_duckdb(data_dir, sql).fetchall())
    estimates = collect_sorted_rows(analytics.approx_return_quantiles(spark, data_dir))
    for actual, (*group_key, returns) in zip(estimates, groups, strict=True):
        n = len(returns)
        assert actual[:3] == (*group_key, n)
        for quantile, estimate in zip(
            sketches.QUANTILES.values(), actual[3:], strict=True
        ):
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n) + 1
            assert (
                returns[max(min_rank, 1) - 1]
                <= estimate
                <= returns[min(max_rank, n) - 1]
            )


def test_return_quantiles_handle_single_outlier_and_null_class(spark):
    facts_df = facts(
        make_report(A, 1, 1),
        make_report(A, 2, None),
        make_report(A, 3, 0),
        make_report(A, 4, 11),
    )
    result_df = sketches.estimate_return_quantiles(
        facts_df, make_fund_versions(fund(A, classe=None))
    )
    assert_rows(result_df, [(NOT_INFORMED, day(1), 1, *[10.0] * 5)])


def test_heavy_hitters_match_exact_counts_within_tolerance(spark, data_dir):
    raw_keys = run_duckdb(data_dir, "SELECT cnpj_fundo FROM inf_diario_raw").fetchall()
    counts = Counter(filter(None, (plain.clean_key(key) for (key,) in raw_keys)))
    total = counts.total()
    actual = analytics.approx_heavy_keys(spark, data_dir).collect()
    assert {key for key, n in counts.items() if n >= total / 100} <= {
        row[0] for row in actual
    }
    for key, estimate, n_total in actual:
        assert n_total == total and counts[key] >= total / 200
        assert abs(estimate - counts[key]) <= total / 200


def test_finds_heavy_hitters_with_more_keys_than_counters(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id < 500, "00.001").when(row_id < 1000, "1").when(row_id < 1490, "2")
    )
    df = spark.range(100_000).select(
        key.otherwise(row_id.cast("string")).alias("cnpj_fundo")
    )
    ((heavy_hitter, estimate, total),) = sketches.find_heavy_hitters(
        df.repartition(5)
    ).collect()
    assert (heavy_hitter, total) == ("00000000000001", 100_000) and abs(
        estimate - 1000
    ) <= 500
    assert_rows(
        sketches.find_heavy_hitters(
            make_df("cnpj_fundo string", [(None,), ("NA",), ("0",)])
        ),
        [],
    )


@pytest.fixture(scope="module")
def twins(large_data_dir):
    vectors = unit_vectors(large_data_dir)
    similarities = (vectors.T @ vectors).stack()
    return {
        pair: value
        for pair, value in similarities[similarities >= 0.95].items()
        if pair[0] < pair[1]
    }


@pytest.mark.parametrize("bits", [None, 11, 17])
def test_similarity_search_has_high_recall_and_no_false_positives(
    spark, large_data_dir, twins, bits
):
    actual = similarity.find_similar_funds(
        Snapshot(spark, large_data_dir).facts, bits=bits
    ).collect()
    assert len({row[:2] for row in actual}) == len(actual) >= 0.95 * len(twins) > 0
    assert all(row.similarity == pytest.approx(twins[row[:2]]) for row in actual)


def test_identical_series_produce_each_pair_once(spark, configure):
    configure(TILE_ROWS.name, 2)
    returns = np.random.default_rng(1).normal(0, 0.01, 70)
    non_matching = {"mirror": -returns, "flat": returns * 0, "young": returns[:59]}
    returns_by_fund = dict.fromkeys("abcde", returns) | non_matching
    facts_df = facts(
        *(
            row
            for history in returns_by_fund.items()
            for row in make_price_series(*history)
        )
    )
    pairs = [(a, b) for a in "abcde" for b in "abcde" if a < b]
    assert_rows(
        similarity.find_similar_funds(facts_df), [(*pair, 1.0) for pair in pairs]
    )
    correlated_df = similarity.find_correlated_funds_by_manager(
        facts_df, make_fund_versions(*map(fund, returns_by_fund))
    )
    assert_rows(correlated_df, [("x", *pair, 70, 1.0) for pair in pairs])


def test_ewma_volatility_matches_recurrence_over_long_series(spark):
    returns = np.random.default_rng(2).normal(0, 0.01, 13_000)
    rows = collect_sorted_rows(
        risk.rolling_volatility(facts(*make_price_series(A, returns)))
    )
    variance = rows[0][2] ** 2
    for _, _, daily_return, _, volatility in rows:
        variance = 0.94 * variance + 0.06 * daily_return**2
        assert math.isclose(volatility, math.sqrt(252 * variance), rel_tol=1e-9)


def test_money_weighted_growth_matches_first_root_from_grid_search(spark, data_dir):
    sql = f"""
        WITH {DAILY}
        SELECT cnpj_fundo, dt_comptc - DATE '2000-01-01' AS nth, vl_patrim_liq::DOUBLE AS assets,
            coalesce(capt_liquida_dia, 0)::DOUBLE AS flow
        FROM daily ORDER BY nth"""
    grid = np.geomspace(0.01, 100, 5_000)
    expected = {}
    for key, fund_pdf in query_duckdb_as_pandas(data_dir, sql).groupby("cnpj_fundo"):
        funded_pdf = fund_pdf[fund_pdf.assets > 0]
        if funded_pdf.nth.max() - funded_pdf.nth.min() >= 30:
            first = funded_pdf.iloc[0]
            last = funded_pdf.iloc[-1]
            period_pdf = fund_pdf[
                (fund_pdf.nth > first.nth) & (fund_pdf.nth <= last.nth)
            ]
            weights = (last.nth - period_pdf.nth.to_numpy()) / (last.nth - first.nth)
            future_values = (
                first.assets * grid
                + grid[:, None] ** weights @ period_pdf.flow.to_numpy()
            )
            is_bracketed = future_values[0] < last.assets < future_values[-1]
            expected[key] = (
                grid[np.argmax(future_values >= last.assets)] if is_bracketed else None
            )
    actual = collect_sorted_rows(
        analytics.money_weighted_return(spark, data_dir), "cnpj_fundo", "growth"
    )
    assert dict(actual) == pytest.approx(expected, rel=0.002)


def test_money_weighted_growth_selects_smallest_root(spark):
    # With y = x ** (1 / 3), fund A's balance equation factors as (y - 1) (y - 2) (y - 3).
    three_root_history = [(1, 0, 1), (11, -6, None), (21, 11, 0), (31, None, 6)]
    facts_df = facts(
        *(
            make_report(A, day_no, flow=flow, vl_patrim_liq=assets)
            for day_no, flow, assets in three_root_history
        ),
        *(
            make_report(B, day_no, vl_patrim_liq=assets)
            for day_no, assets in [(1, 1), (31, 100)]
        ),
        *(make_report(C, day_no, vl_patrim_liq=1) for day_no in (1, 30)),
    )
    assert_rows(
        compute_money_weighted_growth(facts_df).select("cnpj_fundo", "growth"),
        [(A, 1.0), (B, None)],
    )


def test_merges_spelling_variants_but_not_distinct_managers(spark):
    # The manager names and typos are synthetic.
    canonical = "IPÊ GESTÃO DE RECURSOS LTDA"
    variants = [
        "Ipe Gestao de Recursos",
        "IPÊ  GESTÃO DE RECURSOS S.A.",
        "IPÊ GESTÃO DE RECUSROS",
    ]
    other_managers = [
        "IPA GESTÃO DE RECURSOS LTDA",
        "JATOBÁ CAPITAL 1",
        "JATOBÁ CAPITAL 12",
        "ABC",
        "ABCD",
    ]
    names = [canonical] * 3 + variants + other_managers + [None, NOT_INFORMED]
    managers_df = make_df(
        "cnpj_fundo string, gestor string", zip(map(str, range(99)), names)
    )
    resolved = dict(
        collect_sorted_rows(resolve_spellings(managers_df), "gestor", "manager_name")
    )
    assert resolved == dict.fromkeys([canonical, *variants], canonical) | dict(
        zip(other_managers, other_managers)
    )


def test_merges_short_name_variants_that_share_a_fund(spark):
    # The manager names and typos are synthetic.
    rows = [("1", "ITAPU"), ("2", "ITAPU"), ("2", "ITPU"), ("3", "ITAPUA")]
    resolved_df = resolve_spellings(make_df("cnpj_fundo string, gestor string", rows))
    expected = {"ITAPU": "ITAPU", "ITPU": "ITAPU", "ITAPUA": "ITAPUA"}
    assert dict(collect_sorted_rows(resolved_df, "gestor", "manager_name")) == expected
