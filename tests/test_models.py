"""Model tests: held-out accuracy, data leakage, and insufficient training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fundlake.models import anomalies, factors, peers, weekly_flows
from fundlake.queries import models
from fundlake.queries.snapshot import Snapshot
from tests.builders import (
    A,
    B,
    day,
    facts,
    fund,
    make_price_series,
    make_report,
    make_fund_versions,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.series_by_hand import load_plausible_returns, unit_vectors


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_return_factors_match_numpy_svd(spark, data_dir):
    vectors = unit_vectors(data_dir)
    components, singular_values, _ = np.linalg.svd(vectors, full_matrices=False)
    result = to_pandas(models.return_factors(spark, data_dir)).sort_values("dt_comptc")
    for factor, component, singular_value in zip(
        (1, 2, 3), components.T, singular_values
    ):
        rows = result[result.factor == factor]
        assert list(rows.dt_comptc) == list(vectors.index)
        assert np.allclose(rows.weight, component * np.sign(max(component, key=abs)))
        assert np.allclose(rows.explained_share, singular_value**2 / vectors.shape[1])


def test_peer_clusters_are_compact_and_deterministic(spark, data_dir):
    clusters_df = models.cluster_funds(spark, data_dir)
    result = to_pandas(clusters_df).set_index("cnpj_fundo").sort_index()
    returns = load_plausible_returns(data_dir).dropna(axis="columns", thresh=20)
    loss_share = (returns < 0).sum() / returns.count()
    features = pd.concat([returns.mean(), returns.std(), loss_share], axis=1)
    assert np.allclose(result.drop(columns="peer_group"), features)

    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(result.peer_group).transform("mean")
    assert set(result.peer_group) == set(range(6))
    assert (residuals**2).to_numpy().sum() <= standardized.size / 2
    repartitioned_df = Snapshot(spark, data_dir).facts.repartition(7)
    assert_rows(peers.cluster_peer_groups(repartitioned_df), clusters_df.collect())


def test_classifier_beats_majority_class_baseline_on_test_split(spark, large_data_dir):
    result = to_pandas(models.predict_missing_class(spark, large_data_dir))
    train, test = (result[result.split == split] for split in ("train", "test"))
    baseline = (test.known_class == train.known_class.mode()[0]).mean()
    assert (test.predicted_class == test.known_class).mean() >= baseline + 0.3
    assert set(result.predicted_class) <= set(train.known_class)
    assert (result.known_class.isna() == (result.split == "unknown")).all()


def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir):
    snapshot = Snapshot(spark, data_dir)
    is_test = F.substring("cnpj_fundo", -1, 1).isin(*peers.TEST_SPLIT_DIGITS)
    masked_df = snapshot.funds.withColumn(
        "classe", F.when(is_test, "?").otherwise(F.col("classe"))
    )
    original_predictions, masked_predictions = (
        collect_sorted_rows(
            peers.predict_classes(snapshot.facts, funds_df),
            "cnpj_fundo",
            "predicted_class",
        )
        for funds_df in (snapshot.funds, masked_df)
    )
    assert original_predictions == masked_predictions


def test_flow_forecasts_beat_zero_baseline(spark, data_dir):
    result = to_pandas(models.forecast_net_flow(spark, data_dir))
    actual = result.net_flow.astype(float)
    assets = result.base_assets.astype(float)
    assert result.week_start.min() == models.FIRST_TEST_WEEK
    assert ((result.forecast - actual).abs() / assets).mean() < 0.9 * (
        actual.abs() / assets
    ).mean()


def test_large_constant_flows_are_forecast_accurately(spark):
    flows = {"a": 40, "b": -20, "c": 1}
    weekly_rows = [
        (key, day_num, flow)
        for key, flow in flows.items()
        for day_num in range(1, 140, 7)
    ]
    facts_df = facts(
        *(
            make_report(key, day_num, flow=flow, vl_patrim_liq=100)
            for key, day_num, flow in weekly_rows
        )
    )
    forecasts = collect_sorted_rows(
        weekly_flows.forecast_flows(facts_df, day(134)), "cnpj_fundo", "forecast"
    )
    assert dict(forecasts) == pytest.approx(flows, rel=0.05)


def test_heavy_outflows_get_higher_risk_scores(spark, data_dir):
    result = to_pandas(models.redemption_risk(spark, data_dir))
    assert (result.heavy_outflow == (result.net_flow * 50 < -result.base_assets)).all()
    positives, negatives = (
        result.risk[result.heavy_outflow == label].to_numpy() for label in (True, False)
    )
    assert result.risk.between(0, 1).all()
    assert (positives[:, None] > negatives).mean() >= 0.75


def test_redemption_risk_works_after_session_uses_observation(spark):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("n")).collect()
    assert observation.get == {"n": 3}

    weekly_rows = [
        (key, day_num, flow)
        for key, flow in ((A, -9), (B, 1))
        for day_num in range(1, 70, 7)
    ]
    facts_df = facts(
        *(
            make_report(key, day_num, flow=flow, vl_patrim_liq=100)
            for key, day_num, flow in weekly_rows
        )
    )
    risks = dict(
        collect_sorted_rows(
            weekly_flows.redemption_risk(facts_df, day(64)), "cnpj_fundo", "risk"
        )
    )
    assert risks[B] < 0.1 and risks[A] > 0.9


@pytest.mark.parametrize(
    "estimate", [weekly_flows.forecast_flows, weekly_flows.redemption_risk]
)
def test_weekly_estimates_have_no_look_ahead_bias(spark, data_dir, estimate):
    facts_df = Snapshot(spark, data_dir).facts
    week = models.FIRST_TEST_WEEK
    measures = ("capt_liquida_dia", "vl_patrim_liq", "vl_quota")
    masked_df = facts_df.withColumns(
        {m: F.when(F.col("dt_comptc") < week, F.col(m)) for m in measures}
    )
    expected_df, actual_df = (
        estimate(df, week)
        .where(F.col("week_start") == week)
        .drop("net_flow", "heavy_outflow")
        for df in (facts_df, masked_df)
    )
    assert_rows(actual_df, expected_df.collect())


def test_weekly_sample_requires_positive_assets_in_previous_week(spark):
    rows = [
        (1, 1, 50),
        (2, 1, 999),
        (2, 1, 0),
        (8, None, 70),
        (14, -9, None),
        (22, 1, 5),
    ]
    facts_df = facts(
        *(
            make_report(A, day_num, flow=flow, vl_patrim_liq=assets)
            for day_num, flow, assets in rows
        )
    )
    assert_rows(
        weekly_flows.forecast_flows(facts_df, day(1)), [(A, day(8), 50, -9, 0.0)]
    )
    assert_rows(
        weekly_flows.redemption_risk(facts_df, day(1)), [(A, day(8), 50, -9, True, 0.5)]
    )


def test_models_handle_funds_with_constant_prices(spark):
    facts_df = facts(
        *make_price_series("3", [0] * 70),
        *make_price_series("4", [0] * 70),
        make_report(B, 1, None),
    )
    funds_df = make_fund_versions(fund("3", classe="Ações"), fund("4", classe=None))
    assert_rows(factors.compute_return_factors(facts_df), [])
    assert_rows(
        peers.cluster_peer_groups(facts_df), [(key, 0.0, 0.0, 0.0, 0) for key in "34"]
    )
    assert_rows(
        peers.predict_classes(facts_df, funds_df),
        [("3", "train", "Ações", "Ações"), ("4", "unknown", None, "Ações")],
    )


def make_valid_reports(key, seed, scale=1):
    constant_fields = {"captc_dia": 0, "resg_dia": 0, "nr_cotst": 100 * scale}
    for row in make_price_series(
        key, np.random.default_rng(seed).normal(0, 0.005, 100)
    ):
        quote = float(row["vl_quota"]) * scale
        asset_fields = dict.fromkeys(
            ("vl_patrim_liq", "vl_total"), f"{quote * 1000:.2f}"
        )
        yield row | constant_fields | asset_fields | {"vl_quota": f"{quote:.6f}"}


@pytest.mark.parametrize("faulty_day", [1, 50, 101])
def test_flags_only_injected_anomalies_with_expected_signals(spark, faulty_day):
    reports = [
        row
        for seed, key in enumerate("abcdefgh")
        for row in make_valid_reports(key, seed)
    ]
    umbrella_fund_reports = [
        row for scale in (1, 7, 40) for row in make_valid_reports("u", scale, scale)
    ]
    # Inject each synthetic anomaly into a different fund.
    overrides_by_signal = {
        "holders_jump": {"nr_cotst": 5000},
        "portfolio_gap": {"vl_total": 1},
        "flow_mismatch": {"captc_dia": 50_000},
        "missing_measures": {"vl_quota": None, "vl_total": 0},
        "quote_jump": {"vl_quota": 1000},
        "impossible_values": {"vl_quota": -100},
    }
    target_rows = [row for row in reports if row["dt_comptc"] == day(faulty_day)]
    for row, overrides in zip(target_rows, overrides_by_signal.values()):
        row.update(overrides)

    facts_df = facts(*reports, *umbrella_fund_reports)
    ranked_df = anomalies.rank_anomalies(
        anomalies.score_reports(facts_df, make_fund_versions())
    )
    assert collect_sorted_rows(
        ranked_df.dropna(subset="score"), "informe_id"
    ) == collect_sorted_rows(facts_df, "informe_id")
    flagged_df = ranked_df.where("review_rank IS NOT NULL")
    assert collect_sorted_rows(flagged_df, "cnpj_fundo", "main_signal") == list(
        zip("abcdef", overrides_by_signal)
    )
    assert [row.review_rank for row in flagged_df.orderBy("score").collect()] == [
        6,
        5,
        4,
        3,
        2,
        1,
    ]
