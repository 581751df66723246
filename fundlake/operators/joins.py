"""Joins between large, possibly skewed tables and their dimensions.

Broadcasts are never forced, because dimensions grow with the market. Spark broadcasts a side if it
is small enough and otherwise shuffles both. In a shuffle join, hot keys are salted if the caller
provides them, and split by adaptive query execution (AQE) if not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.dedup import keep_last
from fundlake.operators.skew import HotKeys
from fundlake.session import materialize

# Maximum number of versions per key to collect into an array for an as-of join.
MAX_LISTED_VERSIONS = 32


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` that was just grouped by the join key.

    AQE splits a skewed partition only when both sides come directly from a shuffle introduced
    for the join. Rebalancing stops Spark from reusing the lookup's aggregation shuffle, which
    would leave the hot key in one task.
    """
    return rows.join(lookup.hint("rebalance"), list(on), how)


def filter_existing_keys(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key exists in ``stored``, without fan-out from duplicate keys."""
    return lookup_join(rows, stored.select(*keys).distinct(), keys, "left_semi")


def filter_new_keys(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key does not exist in ``stored``."""
    return lookup_join(rows, stored.select(*keys).distinct(), keys, "left_anti")


def join_current(
    rows: DataFrame, versions: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Inner join each row to the ``is_current`` versions of its key. Multiple matches fan out."""
    current = versions.where("is_current").drop("is_current")
    return hot.join(rows, current) if hot else rows.join(current, key)


def get_latest_current_versions(
    versions: DataFrame, key: str, version_id: str
) -> DataFrame:
    """Return the ``is_current`` version with the highest id for each key."""
    return keep_last(versions.where("is_current"), [key], [version_id])


def join_version_as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    version_id: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join each row to the version valid as of ``date_col``, preserving the row count.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Overlaps are
    resolved by latest start, then highest id. Each row is joined to a small array of its key's
    versions and selects a match from it. Keys with more than ``MAX_LISTED_VERSIONS`` versions are
    resolved once per date instead, so the work per row is bounded either way.
    """
    order_cols = ["valid_from", version_id, "valid_to"]
    attribute_cols = [
        name for name in versions.columns if name not in (key, *order_cols)
    ]
    version = F.struct(*order_cols, *attribute_cols)

    def is_effective(candidate: Column) -> Column:
        start = candidate["valid_from"]
        end = candidate["valid_to"]
        return (start <= F.col(date_col)) & (end.isNull() | (F.col(date_col) < end))

    def left_join(rows: DataFrame, lookup: DataFrame, *extra_keys: str) -> DataFrame:
        if hot is None:
            return lookup_join(rows, lookup, [key, *extra_keys], "left")
        return hot.join(rows, lookup, "left", extra_keys)

    version_counts = versions.groupBy(key).count()
    oversized_keys = materialize(
        version_counts.where(F.col("count") > MAX_LISTED_VERSIONS), "crowded-keys"
    )
    # AQE splits a skewed key in the join only if the aggregation cannot reuse its partitioning.
    version_arrays = (
        versions.join(oversized_keys, key, "left_anti")
        .hint("rebalance")
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(version), asc=False).alias("_versions"))
    )
    joined = left_join(rows, version_arrays)
    matched_version = F.get(F.filter("_versions", is_effective), 0)

    if not oversized_keys.isEmpty():
        key_dates = (
            rows.select(key, date_col).distinct().join(oversized_keys, key, "left_semi")
        )
        periods = keep_last(versions, [key, "valid_from", "valid_to"], [version_id])
        daily_versions = (
            periods.join(materialize(key_dates, "crowded-days"), key)
            .where(is_effective(version))
            .groupBy(key, date_col)
            .agg(F.max(version).alias("_settled"))
        )
        joined = left_join(
            joined, materialize(daily_versions, "crowded-winners"), date_col
        )
        matched_version = F.coalesce(matched_version, "_settled")

    version_cols = [f"_winner.{name}" for name in (version_id, *attribute_cols)]
    return joined.withColumn("_winner", matched_version).select(
        *rows.columns, *version_cols
    )
