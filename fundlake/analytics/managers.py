"""Fund manager analytics: flows around manager changes, and groups of connected managers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.analytics.history import get_latest_daily_reports
from fundlake.operators.components import connected_components
from fundlake.operators.joins import lookup_join
from fundlake.operators.series import apply_over_series, add_previous_value
from fundlake.operators.skew import HotKeys
from fundlake.schemas import (
    REPORT_DATE,
    FUND,
    MANAGER,
    NET_FLOW,
    NOT_INFORMED,
    REPORT_ID,
    VERSION_ID,
)
from fundlake.session import materialize


def compute_manager_change_flows(
    facts: DataFrame, funds: DataFrame, n_days: int = 30
) -> DataFrame:
    """Compute report counts and net flow for the ``n_days`` before and after each manager change.

    The change date is the first day of the "after" period.
    """
    with_previous = apply_over_series(
        funds.select(
            VERSION_ID, FUND, F.col("valid_from").alias("change_date"), MANAGER
        ),
        HotKeys.find(funds, FUND, VERSION_ID),
        "change_date",
        lambda df, series: add_previous_value(df, series, MANAGER, "old_gestor"),
    ).withColumnRenamed(MANAGER, "new_gestor")
    old_manager = F.col("old_gestor")
    new_manager = F.col("new_gestor")
    changes = materialize(
        with_previous.where(
            (old_manager != new_manager)
            & has_manager(old_manager)
            & has_manager(new_manager)
        ),
        "changes",
    )

    offset = F.col("offset")
    event_window_dates = (
        changes.select(FUND, "change_date")
        .distinct()
        .withColumn("offset", F.explode(F.sequence(F.lit(-n_days), F.lit(n_days - 1))))
        .withColumn(REPORT_DATE, F.date_add("change_date", offset))
    )
    period_conditions = {"before": offset < 0, "after": offset >= 0}
    measures = {
        name: measure
        for period, condition in period_conditions.items()
        for name, measure in (
            (f"n_{period}", F.count_if(condition)),
            (f"flow_{period}", F.sum(F.when(condition, F.col(NET_FLOW)))),
        )
    }
    changed_funds = changes.select(FUND).distinct()
    affected_facts = HotKeys.find(facts, FUND, REPORT_ID).join(facts, changed_funds)
    event_totals = (
        get_latest_daily_reports(affected_facts, NET_FLOW)
        .join(event_window_dates, [FUND, REPORT_DATE])
        .groupBy(FUND, "change_date")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        lookup_join(changes, event_totals, [FUND, "change_date"], "left")
        .na.fill(0, list(measures))
        .select(VERSION_ID, FUND, "change_date", old_manager, new_manager, *measures)
    )


def group_connected_managers(funds: DataFrame) -> DataFrame:
    """Group managers into connected components, linking those who have managed the same fund."""
    fund_managers = (
        funds.where(has_manager(F.col(MANAGER))).select(FUND, MANAGER).distinct()
    )
    # Linking a fund's managers to one anchor manager yields the same components as linking all pairs.
    anchors = fund_managers.groupBy(FUND).agg(F.min(MANAGER).alias("anchor"))
    components = connected_components(
        lookup_join(fund_managers, anchors, [FUND]).select(MANAGER, "anchor")
    )

    anchor_funds = anchors.select(F.col("anchor").alias(MANAGER), FUND)
    managers = (
        fund_managers.select(MANAGER)
        .unionByName(anchor_funds, allowMissingColumns=True)
        .groupBy(MANAGER)
        .agg(F.count(FUND).alias("n_anchored"))
        .join(components.withColumnRenamed("node", MANAGER), MANAGER, "left")
        .withColumn("group_name", F.coalesce("root", MANAGER))
    )
    groups = managers.groupBy("group_name").agg(
        F.count("*").alias("n_managers"), F.sum("n_anchored").alias("n_funds")
    )
    return lookup_join(managers, groups, ["group_name"]).select(
        MANAGER, *groups.columns
    )


def has_manager(manager: Column) -> Column:
    """Check that the manager is not the ``NOT_INFORMED`` placeholder."""
    return manager != NOT_INFORMED
