"""One-week-ahead net flow forecasts and redemption risk for each fund.

Each sample is a fund and week, with features built only from reports before that week. Models are
trained on the samples before a cut-off date and applied to the rest. The actual outcome is returned
with each prediction for evaluation. Flows are normalized by net assets so that one model serves
funds of all sizes.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.analytics.history import get_latest_daily_reports, fund_window
from fundlake.functions.dates import week_start
from fundlake.functions.numbers import total
from fundlake.models.training import build_feature_vector, fit_deterministically
from fundlake.schemas import REPORT_DATE, FUND, MONEY_TOTAL, NET_ASSETS, NET_FLOW
from fundlake.session import materialize

HEAVY_OUTFLOW_THRESHOLD = Decimal("0.02")
# Shares of assets are asinh-transformed: roughly linear up to this value and logarithmic above it.
# This limits the influence of outliers without clipping them.
SHARE_SCALE = 0.02
BASELINE_WEEKS = 8

_SAMPLE_COLUMNS = (FUND, "week_start", "base_assets", "net_flow")
_TREND_FEATURES = ("last_week", "last_day", "week_before", "usual")


def forecast_flows(facts: DataFrame, cut_off: date) -> DataFrame:
    """Return samples from ``cut_off`` onward with a linear regression ``forecast`` of net flow."""
    samples = build_weekly_samples(facts).withColumns(
        {
            "features": build_feature_vector(map(F.col, _TREND_FEATURES)),
            "label": _scaled_share_of_assets("net_flow"),
        }
    )
    train_df = samples.where(F.col("week_start") < cut_off)
    n_train, n_nonzero = train_df.agg(
        F.count("*"), F.count_if(F.col("label") != 0)
    ).first()
    test_df = samples.where(F.col("week_start") >= cut_off)
    if n_nonzero > 1:
        regression = LinearRegression(
            fitIntercept=False, regParam=1e-6, solver="l-bfgs", maxIter=20
        )
        test_df = fit_deterministically(
            regression, train_df, n_train, FUND, "week_start"
        ).transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", F.lit(0.0))
    predicted_share = SHARE_SCALE * F.sinh(F.col("prediction") / SHARE_SCALE)
    return test_df.select(
        *_SAMPLE_COLUMNS, (predicted_share * F.col("base_assets")).alias("forecast")
    )


def redemption_risk(facts: DataFrame, cut_off: date) -> DataFrame:
    """Return samples from ``cut_off`` onward with the ``risk`` of net outflow over 2% of assets."""
    is_heavy_outflow = F.col("net_flow") < -F.col("base_assets") * F.lit(
        HEAVY_OUTFLOW_THRESHOLD
    )
    features = [
        *map(F.col, _TREND_FEATURES),
        F.abs("last_week"),
        F.col("turnover"),
        F.col("direction"),
    ]
    samples = build_weekly_samples(facts).withColumns(
        {
            "heavy_outflow": is_heavy_outflow,
            "label": is_heavy_outflow.cast("double"),
            "features": build_feature_vector(features),
        }
    )
    train_df = samples.where(F.col("week_start") < cut_off)
    n_train, n_positive = train_df.agg(
        F.count("*"), F.count_if("heavy_outflow")
    ).first()
    test_df = samples.where(F.col("week_start") >= cut_off)
    if 0 < n_positive < n_train:
        regression = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
        test_df = fit_deterministically(
            regression, train_df, n_train, FUND, "week_start"
        ).transform(test_df)
        risk = vector_to_array(F.col("probability"))[1]
    else:
        risk = F.lit((n_positive + 1) / (n_train + 2))
    return test_df.select(*_SAMPLE_COLUMNS, "heavy_outflow", risk.alias("risk"))


def build_weekly_samples(facts: DataFrame) -> DataFrame:
    """Build lagged flow features for each fund-week following a week with positive net assets."""
    weekly = (
        get_latest_daily_reports(facts, NET_ASSETS, NET_FLOW)
        .repartition(FUND)
        .groupBy(FUND, week_start(REPORT_DATE).alias("week_start"))
        .agg(
            total(NET_FLOW, MONEY_TOTAL).alias("net_flow"),
            F.max_by(
                NET_ASSETS, F.when(F.col(NET_ASSETS) > 0, F.col(REPORT_DATE))
            ).alias("assets"),
            F.max_by(NET_FLOW, REPORT_DATE).alias("closing_flow"),
            F.avg(F.signum(NET_FLOW)).alias("sign"),
        )
    )
    week_window = fund_window().orderBy(F.unix_date("week_start"))

    def lag_weeks(n: int, name: str) -> Column:
        return F.max(name).over(week_window.rangeBetween(-7 * n, -7 * n))

    baseline_window = week_window.rangeBetween(-7 * BASELINE_WEEKS, -7)
    flow = F.col("net_flow").cast("double")
    flow_features = {
        "last_week": lag_weeks(1, "net_flow"),
        "last_day": lag_weeks(1, "closing_flow"),
        "week_before": lag_weeks(2, "net_flow"),
        "usual": F.avg(flow).over(baseline_window),
        "turnover": F.avg(F.abs(flow)).over(baseline_window),
    }
    samples = weekly.withColumns(
        {
            "base_assets": lag_weeks(1, "assets"),
            "direction": lag_weeks(1, "sign"),
            **flow_features,
        }
    ).where(F.col("base_assets").isNotNull())
    scaled_features = [
        _scaled_share_of_assets(name).alias(name) for name in flow_features
    ]
    return materialize(
        samples.select(*_SAMPLE_COLUMNS, "direction", *scaled_features), "weekly-cases"
    )


def _scaled_share_of_assets(amount_col: str) -> Column:
    return SHARE_SCALE * F.asinh(
        F.col(amount_col).cast("double") / F.col("base_assets") / SHARE_SCALE
    )
