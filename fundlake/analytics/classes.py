"""Fund class indices, and fund performance relative to the class.

Fund class is a heavily skewed key, so rows are always aggregated or reduced to the top N before
being shuffled by class. Windows partitioned by class run over daily aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.analytics.history import (
    DAILY_RETURN,
    fund_date_window,
    get_current_funds,
    get_daily_quotes,
    compute_plausible_returns,
    with_fund_class,
)
from fundlake.analytics.performance import compute_monthly_returns
from fundlake.functions.numbers import has_multiple_values
from fundlake.schemas import (
    FUND_CLASS,
    REPORT_DATE,
    FUND,
    FUND_NAME,
    NET_ASSETS,
    NOT_INFORMED,
)
from fundlake.session import materialize

INDEX_BASE = 100
MIN_BENCHMARK_FUNDS = 2
MIN_BETA_DAYS = 30


def compute_class_return_index(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute each class's daily return, weighted by lagged net assets, and its index level."""
    quotes = get_daily_quotes(facts, NET_ASSETS).withColumn(
        "weight", F.lag(NET_ASSETS).over(fund_date_window())
    )
    weight = F.col("weight")
    class_returns = (
        with_fund_class(compute_plausible_returns(quotes).where(weight > 0), funds)
        .groupBy(FUND_CLASS, REPORT_DATE)
        .agg(
            F.count("*").alias("n_funds"),
            F.sum(weight).alias("weight_sum"),
            (F.sum(F.col(DAILY_RETURN) * weight) / F.sum(weight)).alias("class_return"),
        )
    )
    class_window = (
        Window.partitionBy(FUND_CLASS)
        .orderBy(REPORT_DATE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_growth = F.product(1 + F.col("class_return")).over(class_window)
    return class_returns.withColumn("index_level", INDEX_BASE * cumulative_growth)


def compute_fund_betas(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute each fund's beta, alpha and correlation against its equal-weighted class return."""
    returns_with_class = with_fund_class(
        compute_plausible_returns(get_daily_quotes(facts)), funds
    )
    returns = materialize(
        returns_with_class.select(FUND, FUND_CLASS, REPORT_DATE, DAILY_RETURN),
        "returns",
    )
    class_means = returns.groupBy(FUND_CLASS, REPORT_DATE).agg(
        F.avg(DAILY_RETURN).alias("benchmark"), F.count("*").alias("n_funds")
    )
    benchmarks = materialize(
        class_means.where(F.col("n_funds") >= MIN_BENCHMARK_FUNDS), "benchmarks"
    )

    covariance = F.covar_pop(DAILY_RETURN, "benchmark")
    beta = F.when(
        has_multiple_values("benchmark"),
        F.try_divide(covariance, F.var_pop("benchmark")),
    )
    correlation = F.try_divide(
        covariance, F.stddev_pop(DAILY_RETURN) * F.stddev_pop("benchmark")
    )
    regression_stats = (
        returns.join(benchmarks, [FUND_CLASS, REPORT_DATE])
        .groupBy(FUND, FUND_CLASS)
        .agg(
            F.count("*").alias("n_days"),
            beta.alias("beta"),
            (F.avg(DAILY_RETURN) - beta * F.avg("benchmark")).alias("alpha"),
            F.when(
                has_multiple_values(DAILY_RETURN) & has_multiple_values("benchmark"),
                correlation,
            ).alias("correlation"),
        )
    )
    return regression_stats.where(F.col("n_days") >= MIN_BETA_DAYS)


def rank_top_funds(facts: DataFrame, funds: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` funds by return per class and month, with the number of funds ranked."""
    current_funds = get_current_funds(funds, FUND_NAME, FUND_CLASS).na.fill(
        {FUND_CLASS: NOT_INFORMED}
    )
    group_keys = [FUND_CLASS, "month_start"]
    returns = (
        compute_monthly_returns(facts)
        .where(F.col("return_pct").isNotNull())
        .join(current_funds, FUND)
    )
    candidates = materialize(
        returns.select(*group_keys, FUND, FUND_NAME, "return_pct"), "league"
    )
    # Filtering directly on row_number lets Spark keep only each partition's top N before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("return_pct"), FUND)
    )
    top_funds = candidates.withColumn("place", rank).where(F.col("place") <= top_n)
    group_sizes = candidates.groupBy(*group_keys).agg(F.count("*").alias("n_ranked"))
    return top_funds.join(group_sizes, group_keys).select(
        *group_keys, "place", FUND, FUND_NAME, "return_pct", "n_ranked"
    )
