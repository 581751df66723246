"""Attribution of month-over-month asset growth, and performance persistence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fundlake.analytics.history import (
    get_latest_daily_reports,
    get_adjacent_month_value,
    with_fund_class,
)
from fundlake.functions.dates import month_start
from fundlake.functions.finance import percent_of, return_pct
from fundlake.functions.numbers import total
from fundlake.operators.joins import lookup_join
from fundlake.operators.ordering import rank_descending
from fundlake.schemas import (
    FUND_CLASS,
    REPORT_DATE,
    FUND,
    MONEY_TOTAL,
    NET_ASSETS,
    NET_FLOW,
    SHARE_PRICE,
)
from fundlake.session import materialize

QUARTILES = (1, 2, 3, 4)


def build_asset_bridge(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Reconcile opening to closing net assets per class and month.

    ``opening + entered - departed + net_flow + performance = closing`` holds exactly. A fund enters
    or departs if it has net assets in only one of the two months. Flow and performance cover
    continuing funds only. The month in which a class loses its last fund is included, unless it
    falls after the last month in the data.
    """
    closing = F.col("closing")
    net_flow = F.col("net_flow")
    # Duplicate each month's closing assets as the next month's opening assets.
    is_opening = F.col("months_on") == 1
    fund_months = (
        _get_month_end_snapshots(facts)
        .where(F.col("assets").isNotNull())
        .withColumn("months_on", F.explode(F.lit([0, 1])))
        .groupBy(FUND, F.add_months("month_start", "months_on").alias("month_start"))
        .agg(
            F.max(F.when(is_opening, F.col("assets"))).alias("opening"),
            F.max(F.when(~is_opening, F.col("assets"))).alias("closing"),
            F.max(F.when(~is_opening, net_flow)).alias("net_flow"),
        )
    )
    opening = F.col("opening")
    components = {
        "opening": opening,
        "entered": F.when(opening.isNull(), closing),
        "departed": F.when(closing.isNull(), opening),
        "net_flow": F.when(opening.isNotNull(), net_flow),
        "performance": closing - opening - net_flow,
        "closing": closing,
    }
    agg_exprs = [
        total(amount, MONEY_TOTAL).alias(name) for name, amount in components.items()
    ]
    return (
        with_fund_class(fund_months, funds)
        .groupBy(FUND_CLASS, "month_start")
        .agg(F.count(closing).alias("n_funds"), *agg_exprs)
        .where(F.col("month_start") <= facts.agg(F.max(REPORT_DATE)).scalar())
    )


def compute_performance_persistence(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute next-month quartile transitions and flows per class and monthly return ``quartile``.

    ``n_to_1`` to ``n_to_4`` count the transitions to each quartile; without manager skill, they are
    roughly equal. ``next_flow_pct`` is the next month's net flow as a percentage of assets, which
    measures return chasing by investors.
    """
    transitions = _rank_monthly_returns(facts, funds).withColumns(
        {
            "next_quartile": get_adjacent_month_value("quartile", 1),
            "next_flow": get_adjacent_month_value("net_flow", 1),
        }
    )
    total_next_flow = F.sum(
        F.when(F.col("assets").isNotNull(), F.col("next_flow"))
    ).cast(MONEY_TOTAL)
    return (
        transitions.where(F.col("next_quartile").isNotNull())
        .groupBy(FUND_CLASS, "quartile")
        .agg(
            F.count("*").alias("n_cases"),
            *(
                F.count_if(F.col("next_quartile") == quartile).alias(f"n_to_{quartile}")
                for quartile in QUARTILES
            ),
            percent_of(total_next_flow, F.sum("assets"), DecimalType(28, 4)).alias(
                "next_flow_pct"
            ),
        )
    )


def _rank_monthly_returns(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Add the return ``quartile`` within each class and month that has at least four funds.

    Quartile 1 has the highest returns. Tied funds get the same quartile.
    """
    group_keys = [FUND_CLASS, "month_start"]
    returns = (
        _get_month_end_snapshots(facts)
        .withColumn("last_quote", get_adjacent_month_value("quote", -1))
        .withColumn("return_pct", return_pct(F.col("quote"), F.col("last_quote")))
        .na.drop(subset=["quote", "last_quote"])
    )
    returns_with_class = materialize(with_fund_class(returns, funds), "monthly-returns")
    group_sizes = (
        returns_with_class.groupBy(*group_keys)
        .count()
        .where(F.col("count") >= len(QUARTILES))
    )
    ranked = lookup_join(
        rank_descending(returns_with_class, group_keys, "return_pct", "place"),
        group_sizes,
        group_keys,
    )
    quartile = F.floor((F.col("place") - 1) * len(QUARTILES) / F.col("count")) + 1
    return ranked.withColumn("quartile", quartile.cast("int"))


def _get_month_end_snapshots(facts: DataFrame) -> DataFrame:
    """Return the last positive ``assets`` and ``quote`` and total ``net_flow`` per fund and month."""

    def get_last_positive(measure: str) -> Column:
        return F.max_by(measure, F.when(F.col(measure) > 0, F.col(REPORT_DATE)))

    return (
        get_latest_daily_reports(facts, SHARE_PRICE, NET_ASSETS, NET_FLOW)
        .repartition(FUND)
        .groupBy(FUND, month_start(REPORT_DATE).alias("month_start"))
        .agg(
            get_last_positive(NET_ASSETS).alias("assets"),
            get_last_positive(SHARE_PRICE).alias("quote"),
            total(NET_FLOW, MONEY_TOTAL).alias("net_flow"),
        )
    )
