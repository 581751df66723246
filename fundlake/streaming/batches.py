"""Write streaming micro-batches to tables with exactly-once semantics.

After a restart, Spark replays the unfinished batch. Each table stores the last batch ID in the same
commit as that batch's rows, so batches that were already committed can be skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundlake.session import materialize, temporary_scratch
from fundlake.sources.table import Metadata, Table


@dataclass(frozen=True)
class MicroBatch:
    """The ``rows`` of one micro-batch, with idempotent write methods."""

    rows: DataFrame
    number: int
    stream: str

    @property
    def receipt(self) -> Metadata:
        """Commit metadata that marks this batch as written to a table."""
        return {self.stream: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to ``table``."""
        return table.note(self.stream, -1) < self.number

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to ``table``, unless this batch is already committed to it."""
        if self.is_new_to(table):
            table.append(rows, self.receipt)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite ``table`` with ``rows``, unless this batch is already committed to it."""
        if self.is_new_to(table):
            table.replace(rows, notes=self.receipt)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval of a streaming query.

    Without an ``interval`` (such as "1 minute"), the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, calling ``process_batch`` on each batch with its own scratch space."""

        def run_batch(rows: DataFrame, batch_id: int) -> None:
            spark = rows.sparkSession
            # Spark stores the query ID in the checkpoint, so it changes whenever batch IDs reset.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with temporary_scratch(spark):
                process_batch(
                    MicroBatch(rows, batch_id, f"stream:{query_id or self.checkpoint}")
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(run_batch)
            .start()
        )


def upsert(table: Table, rows: DataFrame, key_cols: Sequence[str]) -> None:
    """Upsert ``rows`` into ``table``, replacing matches on ``key_cols`` and inserting the rest.

    This is idempotent, so replayed batches are never skipped. That matters for stateful streams,
    which commit their state only when the batch is consumed.
    """
    updates_df = materialize(rows, "upserts")
    unchanged_df = (
        table.create(rows.schema).read().join(updates_df, list(key_cols), "left_anti")
    )
    table.replace(unchanged_df.unionByName(updates_df))
