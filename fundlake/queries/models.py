"""Models trained on the warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundlake.models import anomalies, factors, peers, weekly_flows
from fundlake.queries.snapshot import Snapshot

FIRST_TEST_WEEK = date(2023, 10, 2)


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of daily returns across all funds.

    They show how much of the market's risk is explained by common factors.
    """
    return factors.compute_return_factors(Snapshot(spark, data_dir).facts)


def cluster_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into six peer groups for comparison, regardless of their registered class.

    The features are mean return, volatility and the share of days with a negative return.
    """
    return peers.cluster_peer_groups(Snapshot(spark, data_dir).facts)


def predict_missing_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reporting fund's class and return it with the known class, if any.

    Funds without a class have no benchmark. The 'test' funds are held out to measure prediction
    accuracy.
    """
    snapshot = Snapshot(spark, data_dir)
    return peers.predict_classes(snapshot.facts, snapshot.funds)


def forecast_net_flow(
    spark: SparkSession, data_dir: str, cut_off: date = FIRST_TEST_WEEK
) -> DataFrame:
    """Return each fund's weekly net flow and its one-week-ahead forecast from ``cut_off`` on.

    The forecast supports cash planning. The model is trained only on weeks before the cut-off.
    """
    return weekly_flows.forecast_flows(Snapshot(spark, data_dir).facts, cut_off)


def redemption_risk(
    spark: SparkSession, data_dir: str, cut_off: date = FIRST_TEST_WEEK
) -> DataFrame:
    """Estimate each fund's weekly probability of heavy redemptions from ``cut_off`` on.

    Redemptions are heavy when they exceed 2% of assets. Each estimate includes the actual outcome
    for model evaluation.
    """
    return weekly_flows.redemption_risk(Snapshot(spark, data_dir).facts, cut_off)


def report_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's anomaly score across its measures and rank the outliers for review.

    Rank 1 has the highest review priority, and ``main_signal`` identifies the main contributor.
    """
    snapshot = Snapshot(spark, data_dir)
    return anomalies.rank_anomalies(
        anomalies.score_reports(snapshot.facts, snapshot.funds)
    )
