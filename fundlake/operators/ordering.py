"""Sorting, numbering and ranking without shuffling a whole table or group into one partition."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fundlake.operators.joins import lookup_join
from fundlake.operators.series import Series
from fundlake.session import materialize

# Values within about 0.1% of each other share a bucket during ranking.
_BUCKETS_PER_LOG_UNIT = 1024
# The lower bits of ``monotonically_increasing_id`` hold the row number within a partition.
_ROW_BITS = 33


def sort_nulls_last(
    df: DataFrame, sort_col: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Sort all rows by ``sort_col`` in ascending order, with nulls last.

    Decimals are slow to compare, so they are sorted as doubles. Only values that exceed double
    precision are also compared as exact decimals.
    """
    dtype = df.schema[sort_col].dataType
    if not isinstance(dtype, DecimalType):
        return df.orderBy(F.asc_nulls_last(sort_col), *tie_break)
    approx_value = F.col(sort_col).cast("double")
    exceeds_precision = F.abs(approx_value) >= 10.0 ** (
        sys.float_info.dig - dtype.scale
    )
    with_sort_keys = df.withColumns(
        {"_rough": approx_value, "_exact": F.when(exceeds_precision, F.col(sort_col))}
    )
    return with_sort_keys.orderBy(
        F.asc_nulls_last("_rough"), "_exact", *tie_break
    ).select(*df.columns)


def add_surrogate_keys(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys starting at ``after + 1``, sorted by ``order_by``.

    The other columns break ties, so the keys are deterministic. Each range partition is numbered
    independently and offset by the row count of the preceding partitions. The partitions are
    materialized first to keep them stable across task retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by, *df.columns
    )
    numbered = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offset = F.lit(np.fromiter(accumulate(ordered_sizes, initial=after + 1), np.int64))[
        partition_id
    ]
    return numbered.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each row as 1 plus the count of greater, non-null ``value_col`` values in its group.

    Ties are counted first and the counts are accumulated in buckets of similar magnitude, so
    neither a large group nor a frequent value ends up in one task. ``df`` is read twice.
    """
    negated = -F.col(value_col)
    log_bucket = F.floor(
        F.signum(negated) * F.log1p(F.abs(negated)) * _BUCKETS_PER_LOG_UNIT
    )
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_ties"))
        .withColumns({"_negated": negated, "_magnitude": log_bucket})
    )
    descending_series = Series(tuple(group_cols), ("_negated",), ("_magnitude",))
    cumulative_counts = descending_series.running(
        value_counts, "_at_least", F.col("_ties"), F.sum
    )
    ranks = cumulative_counts.select(
        *group_cols,
        value_col,
        (F.col("_at_least") - F.col("_ties") + 1).alias(output_col),
    )
    return lookup_join(df, ranks, [*group_cols, value_col]).select(
        *df.columns, output_col
    )
