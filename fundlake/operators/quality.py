"""Row counts and the data quality checks that a dataset must pass before it is written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.numbers import total
from fundlake.operators.columns import union_all


def count_rows_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with ``stage`` and ``n_rows`` for each named DataFrame."""
    return union_all(
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("n_rows"))
        for stage, df in stages.items()
    )


def profile_keys(df: DataFrame, key: str, per: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``null_keys``, ``n_keys`` (distinct, non-null) and ``duplicate_keys``.

    Duplicates are the rows beyond the first for each key, including null: three equal keys count
    as two duplicates.
    """
    key_counts = df.groupBy(*per, key).agg(F.count("*").alias("copies"))
    row_count = F.col("copies")
    return key_counts.groupBy(*per).agg(
        total(row_count, "long").alias("n_rows"),
        total(F.when(F.col(key).isNull(), row_count), "long").alias("null_keys"),
        F.count(key).alias("n_keys"),
        total(row_count - 1, "long").alias("duplicate_keys"),
    )


def validate(
    df: DataFrame, key: str, unique: bool, per: Sequence[str] = ()
) -> DataFrame:
    """Validate a dataset, optionally grouped by the ``per`` columns.

    Extends :func:`profile_keys` with ``passed`` and the first ``reason`` that applies: 'empty',
    'null_keys', 'duplicate_keys' or 'ok'. If ``unique`` is false, duplicates are allowed and their
    count is null.
    """
    profile = profile_keys(df, key, per)
    if not unique:
        profile = profile.withColumn("duplicate_keys", F.lit(None).cast("long"))
    reason = (
        F.when(F.col("n_rows") == 0, "empty")
        .when(F.col("null_keys") > 0, "null_keys")
        .when(F.col("duplicate_keys") > 0, "duplicate_keys")
        .otherwise("ok")
    )
    return profile.withColumns({"passed": reason == "ok", "reason": reason})
