"""Streaming jobs that update reports incrementally as facts and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlake.analytics.flows import FLOW_TOTALS
from fundlake.analytics.history import with_fund_class
from fundlake.functions.dates import week_start
from fundlake.functions.numbers import round_decimal
from fundlake.operators.columns import union_all
from fundlake.operators.dedup import keep_last
from fundlake.plans.refresh import ReportTable, refresh_returns
from fundlake.schemas import (
    FUND_CLASS,
    REPORT_DATE,
    FILE_NAME,
    FUND,
    SHAREHOLDER_COUNT,
    MONEY,
    NET_ASSETS,
    SHARE_PRICE,
    REPORT_ID,
)
from fundlake.session import materialize
from fundlake.sources.table import Table
from fundlake.streaming.batches import MicroBatch, StreamConfig, upsert

POSITION_COLUMNS = (REPORT_ID, REPORT_DATE, SHARE_PRICE, NET_ASSETS, SHAREHOLDER_COUNT)


def maintain_positions(
    facts: DataFrame, schedule: StreamConfig, positions: Table
) -> StreamingQuery:
    """Maintain each fund's latest price, net assets and shareholders, report count and peak price.

    A correction replaces the report for its date, but a late report never overwrites a newer date.
    No watermark is set, so late reports are always counted. State is one row per fund.
    """
    latest_df = (
        facts.groupBy(FUND)
        .agg(
            F.max_by(
                F.struct(*POSITION_COLUMNS), F.struct(REPORT_DATE, REPORT_ID)
            ).alias("position"),
            F.count("*").alias("n_reports"),
            F.max(SHARE_PRICE).alias("peak_quote"),
        )
        .select(FUND, "position.*", "n_reports", "peak_quote")
    )
    return schedule.start(
        latest_df, lambda batch: upsert(positions, batch.rows, [FUND]), "update"
    )


def maintain_returns(
    facts: DataFrame,
    schedule: StreamConfig,
    funds: DataFrame,
    report: ReportTable,
    seen: Table,
) -> StreamingQuery:
    """Incrementally refresh the returns ``report`` to reflect all facts accumulated in ``seen``.

    Facts must arrive in ID order, but their dates may be arbitrarily late: the rows around a late
    report are recomputed. If ``seen`` is partitioned by month, a batch reads only the affected
    months and those immediately before them.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.append(seen, batch.rows)
        refresh_returns(report, seen, funds, new=batch.rows)

    return schedule.start(facts, process_batch)


def maintain_weekly_flows(
    daily: DataFrame,
    schedule: StreamConfig,
    funds: DataFrame,
    totals: Table,
    counted: Table,
) -> StreamingQuery:
    """Maintain flow ``totals`` per class and week, using the latest file for each fund and date.

    ``counted``, a table partitioned by date or month, logs every report applied to the totals, so
    that a restatement can subtract exactly what the previous version added.
    """
    rounded_flows = [
        round_decimal(F.col(measure), MONEY.scale).alias(name)
        for name, measure in FLOW_TOTALS.items()
    ]
    previous = F.col("old")
    flow_deltas = [
        (F.col(name) - F.zeroifnull(previous[name])).cast("decimal(32,2)").alias(name)
        for name in FLOW_TOTALS
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("n_reports", *FLOW_TOTALS)]

    def process_batch(batch: MicroBatch) -> None:
        log_df = counted.create(batch.rows.schema).read(
            counted.partitions_of(batch.rows)
        )
        updates_df = materialize(
            _get_new_or_restated_reports(batch.rows, log_df), "newer-reports"
        )
        deltas_df = with_fund_class(updates_df, funds).select(
            FUND_CLASS,
            week_start(REPORT_DATE).alias("week_start"),
            previous.isNull().cast("long").alias("n_reports"),
            *flow_deltas,
        )
        combined_df = union_all([totals.create(deltas_df.schema).read(), deltas_df])
        # Write the log last so that a retried batch computes the same deltas.
        batch.replace(
            totals, combined_df.groupBy(FUND_CLASS, "week_start").agg(*sum_exprs)
        )
        batch.append(counted, updates_df)

    return schedule.start(
        daily.select(FUND, REPORT_DATE, FILE_NAME, *rounded_flows), process_batch
    )


def _get_new_or_restated_reports(
    incoming_df: DataFrame, counted: DataFrame
) -> DataFrame:
    """Return new or restated reports, with any previously counted version in the ``old`` column."""
    existing_df = keep_last(counted, [FUND, REPORT_DATE], [FILE_NAME]).select(
        FUND, REPORT_DATE, F.struct(FILE_NAME, *FLOW_TOTALS).alias("old")
    )
    joined_df = existing_df.join(
        keep_last(incoming_df, [FUND, REPORT_DATE], [FILE_NAME]),
        [FUND, REPORT_DATE],
        "right",
    )
    return joined_df.where(
        F.col("old").isNull() | (F.col(FILE_NAME) > F.col("old")[FILE_NAME])
    )
