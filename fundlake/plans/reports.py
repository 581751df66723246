"""The two standard reports: daily returns with a moving average of net flow, and drawdowns.

Neither deduplicates facts, so an umbrella fund that files thousands of rows a day causes skew.
Their windows use :func:`fundlake.operators.series.apply_over_series`, which splits such hot keys.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.finance import drawdown_pct, return_pct
from fundlake.functions.numbers import rounded_ratio
from fundlake.operators.columns import drop_null_rows
from fundlake.operators.joins import join_current
from fundlake.operators.ordering import sort_nulls_last
from fundlake.operators.series import (
    Series,
    add_moving_average,
    apply_over_series,
    add_previous_value,
    add_running_max,
)
from fundlake.operators.skew import HotKeys
from fundlake.schemas import (
    REPORT_DATE,
    FUND,
    MONEY,
    FUND_NAME,
    NET_FLOW,
    SHARE_PRICE,
    REPORT_ID,
    VERSION_ID,
)

MOVING_AVERAGE_ROWS = 7

DAILY_RETURN = "retorno_diario_pct"
FLOW_AVERAGE = "media_movel_captacao_7d"
PEAK = "cota_maxima_historica"
DRAWDOWN = "drawdown_pct"

RETURNS_COLUMNS = (
    FUND_NAME,
    FUND,
    REPORT_DATE,
    SHARE_PRICE,
    DAILY_RETURN,
    FLOW_AVERAGE,
)
DRAWDOWN_COLUMNS = (FUND, REPORT_DATE, SHARE_PRICE, PEAK, DRAWDOWN)


def build_returns_report(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute each fact's percent return and a seven-row moving average of net flow per fund.

    Facts without a previous share price or a current fund version are excluded from both the output
    and the average. As a result, a fund's first flow is never averaged, and a fund with two current
    versions has its rows duplicated.
    """
    return returns_rows(facts, funds).select(*RETURNS_COLUMNS)


def returns_rows(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the rows of :func:`build_returns_report`, including the fact id."""
    versions = funds.select(FUND, VERSION_ID, FUND_NAME, "is_current")
    hot = find_hot_funds(facts)

    def compute(reports: DataFrame, series: Series) -> DataFrame:
        if not series.slices:
            return _compute_report_metrics(reports, series, versions)
        compute_metrics = partial(
            _compute_report_metrics, versions=hot.split(versions)[0], hot=hot
        )
        # With consecutive null prices dropped, at least every other fact yields a row for the next.
        return series.looking_back(
            reports,
            2 * MOVING_AVERAGE_ROWS,
            compute_metrics,
            thin=_drop_consecutive_null_quotes,
        )

    reports = facts.select(REPORT_ID, FUND, REPORT_DATE, SHARE_PRICE, NET_FLOW)
    metrics = apply_over_series(reports, hot, REPORT_DATE, compute)
    daily_return = return_pct(F.col(SHARE_PRICE), F.col("previous"))
    return metrics.withColumn(DAILY_RETURN, daily_return).select(
        REPORT_ID, *RETURNS_COLUMNS
    )


def drawdown_report(facts: DataFrame) -> DataFrame:
    """Compute each fact's drawdown from its fund's running peak, sorted worst first, nulls last."""
    drawdowns = compute_drawdowns(facts)
    # Many rows have zero drawdown. The tiebreaker lets the sort distribute them across tasks.
    return sort_nulls_last(drawdowns, DRAWDOWN, tie_break=[REPORT_ID]).select(
        *DRAWDOWN_COLUMNS
    )


def compute_drawdowns(facts: DataFrame) -> DataFrame:
    """Return the rows of :func:`drawdown_report`, unsorted and including the fact id."""
    return with_drawdown(compute_running_peaks(facts))


def compute_running_peaks(facts: DataFrame, at_least: str = SHARE_PRICE) -> DataFrame:
    """Return each fact's id, fund, date and share price, with the fund's running maximum price.

    The ``at_least`` column can seed the maximum with the peak of earlier rows not in ``facts``.
    """
    return apply_over_series(
        facts.select(
            REPORT_ID,
            FUND,
            REPORT_DATE,
            SHARE_PRICE,
            F.greatest(SHARE_PRICE, at_least).alias(PEAK),
        ),
        find_hot_funds(facts),
        REPORT_DATE,
        lambda reports, series: add_running_max(reports, series, PEAK, PEAK),
    )


def with_drawdown(peaks: DataFrame) -> DataFrame:
    """Add the percent drawdown of the share price from its peak."""
    return peaks.withColumn(DRAWDOWN, drawdown_pct(F.col(SHARE_PRICE), F.col(PEAK)))


def find_hot_funds(facts: DataFrame) -> HotKeys:
    """Find skewed fund keys with too many facts for a single task."""
    return HotKeys.find(facts, FUND, REPORT_ID)


def _compute_report_metrics(
    reports: DataFrame, series: Series, versions: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Keep rows with a ``previous`` price and add the fund name and net flow moving average."""
    with_previous = drop_null_rows(
        add_previous_value(reports, series, SHARE_PRICE, "previous"), ["previous"]
    )
    with_names = join_current(with_previous, versions, FUND, hot)
    ordered_series = series.then_by(VERSION_ID)
    money_ratio = partial(rounded_ratio, result=MONEY)
    return add_moving_average(
        with_names,
        ordered_series,
        NET_FLOW,
        FLOW_AVERAGE,
        MOVING_AVERAGE_ROWS,
        money_ratio,
    )


def _drop_consecutive_null_quotes(reports: DataFrame, series: Series) -> DataFrame:
    """Drop rows whose current and previous share prices are both null; they affect no returns."""
    is_null_price = F.col(SHARE_PRICE).isNull()
    is_consecutive_null = is_null_price & F.lag(is_null_price, default=False).over(
        series.window
    )
    return (
        reports.withColumn("_idle", is_consecutive_null)
        .where(~F.col("_idle"))
        .drop("_idle")
    )
