"""Replay a stored table through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlake.session import scratch_folder, temporary_scratch
from fundlake.sources import storage
from fundlake.streaming.batches import StreamConfig


def replay(
    df: DataFrame,
    arrival_order: Column,
    start_query: Callable[[DataFrame, StreamConfig], StreamingQuery],
    n_deliveries: int = 3,
) -> None:
    """Replay ``df`` in deliveries split by equal ranges of the non-null integer ``arrival_order``.

    ``start_query(stream, config)`` runs to completion after each delivery is written to the input
    directory, so every delivery after the first reaches a job restarted from its checkpoint.
    """
    spark = df.sparkSession
    min_order, max_order = df.agg(
        F.zeroifnull(F.min(arrival_order)), F.zeroifnull(F.max(arrival_order))
    ).first()
    bounds = [
        min_order + (max_order - min_order + 1) * i // n_deliveries
        for i in range(n_deliveries + 1)
    ]
    with temporary_scratch(spark):
        input_dir = scratch_folder(spark, "inbox")
        checkpoint_dir = scratch_folder(spark, "progress")
        for lower, upper in pairwise(bounds):
            df.where(arrival_order.between(lower, upper - 1)).write.mode(
                "append"
            ).parquet(input_dir)
            stream_df = spark.readStream.schema(df.schema).parquet(
                storage.escape_glob(input_dir)
            )
            start_query(stream_df, StreamConfig(checkpoint_dir)).awaitTermination()
