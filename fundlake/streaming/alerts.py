"""Streaming alerts for funds whose drawdown reaches a threshold."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from fundlake.functions.finance import FALL_PCT, drawdown_pct
from fundlake.operators.dedup import keep_first
from fundlake.schemas import REPORT_DATE, FUND, PRICE, SHARE_PRICE, REPORT_ID
from fundlake.session import materialize
from fundlake.sources.table import Table
from fundlake.streaming.batches import MicroBatch, StreamConfig, upsert

DRAWDOWN_ALERT_THRESHOLD = Decimal("0.1")

ALERT_STATE_SCHEMA = StructType(
    [
        StructField(FUND, StringType()),
        StructField("last_date", DateType()),
        StructField("last_peak", PRICE),
        StructField("alert_open", BooleanType()),
    ]
)


def raise_drawdown_alerts(
    facts: DataFrame,
    schedule: StreamConfig,
    alerts: Table,
    watch: Table,
    fall: Decimal = DRAWDOWN_ALERT_THRESHOLD,
) -> StreamingQuery:
    """Start a stream that appends to ``alerts`` when a fund's drawdown reaches ``fall``.

    ``fall`` is a fraction of the peak price. A fund does not alert again until it has recovered to
    that peak. Reports are processed in ID order and skipped unless they advance the fund's date.

    ``watch`` stores each fund's last date, peak and alert status. It is a table rather than per-key
    streaming state, so that a hot key's rows can be deduplicated to one per date before they are
    shuffled to a single task.
    """
    is_new_alert = F.col("is_open") & ~F.col("was_open")
    drawdown = drawdown_pct(F.col(SHARE_PRICE), F.col("peak_quote"), FALL_PCT).alias(
        "drawdown_pct"
    )

    def process_batch(batch: MicroBatch) -> None:
        deduped_df = keep_first(batch.rows, [FUND, REPORT_DATE], [REPORT_ID])
        state_df = _compute_alert_state(
            watch.create(ALERT_STATE_SCHEMA).read(), deduped_df, fall
        )
        updates_df = materialize(
            state_df.where(is_new_alert | F.col("is_latest")), "alert-steps"
        )

        alerts_df = updates_df.where(is_new_alert).select(
            REPORT_ID, FUND, REPORT_DATE, SHARE_PRICE, "peak_quote", drawdown
        )
        batch.append(alerts, alerts_df)
        latest_state_df = updates_df.where("is_latest").select(
            FUND, REPORT_DATE, "peak_quote", "is_open"
        )
        upsert(watch, latest_state_df.toDF(*ALERT_STATE_SCHEMA.names), [FUND])

    return schedule.start(
        facts.where(F.col(SHARE_PRICE) > 0).select(
            REPORT_ID, FUND, REPORT_DATE, SHARE_PRICE
        ),
        process_batch,
    )


def _compute_alert_state(
    state_df: DataFrame, reports_df: DataFrame, fall: Decimal
) -> DataFrame:
    """Drop late reports, then add the running peak and the alert status before and after each."""
    fund_window = Window.partitionBy(FUND).orderBy(REPORT_ID)
    preceding_window = fund_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = fund_window.rowsBetween(Window.unboundedPreceding, 0)
    accepted_df = (
        state_df.join(reports_df, FUND, "right")
        .withColumn(
            "reached",
            F.greatest("last_date", F.max(REPORT_DATE).over(preceding_window)),
        )
        .where(F.col("reached").isNull() | (F.col(REPORT_DATE) > F.col("reached")))
        .withColumn(
            "peak_quote",
            F.greatest("last_peak", F.max(SHARE_PRICE).over(running_window)),
        )
    )
    # A price at the peak closes the alert, and a drawdown at or above the threshold opens it.
    # Any other price leaves the status unchanged.
    price = F.col(SHARE_PRICE)
    peak = F.col("peak_quote")
    transition = F.when(price == peak, False).when(
        price <= peak * F.lit(1 - fall), True
    )

    def is_alert_open(window: WindowSpec) -> Column:
        return F.coalesce(
            F.last(transition, ignorenulls=True).over(window),
            "alert_open",
            F.lit(False),
        )

    return accepted_df.withColumns(
        {
            "was_open": is_alert_open(preceding_window),
            "is_open": is_alert_open(running_window),
            "is_latest": F.lead(REPORT_ID).over(fund_window).isNull(),
        }
    )
