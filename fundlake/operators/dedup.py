"""Deduplication to one row per key.

Uses aggregations instead of window functions: partial aggregation runs before the shuffle, so even
a key with billions of duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

_FIXED_WIDTH = BooleanType | DateType | NumericType


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by`` values.

    The ``order_by`` columns must be non-null and uniquely order each key's distinct rows.
    ``count_as`` names an optional column for the key's row count before deduplication.
    """
    return _deduplicate(df, keys, order_by, F.min_by, count_as)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values per key; see :func:`keep_first`."""
    return _deduplicate(df, keys, order_by, F.max_by, count_as)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    count_as: str | None,
) -> DataFrame:
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    value_types = {
        column.name: column.dataType for column in df.schema if column.name not in keys
    }
    grouped = df.groupBy(*keys)
    row_count = F.count("*").alias(count_as or "_copies")
    if len(order_by) == 1 and all(
        isinstance(dtype, _FIXED_WIDTH) for dtype in value_types.values()
    ):
        # Aggregating fixed-width columns individually allows a hash aggregate and avoids a sort.
        deduplicated = grouped.agg(
            row_count,
            *(agg_func(F.col(name), sort_key).alias(name) for name in value_types),
        )
    else:
        deduplicated = grouped.agg(
            row_count, agg_func(F.struct(*value_types), sort_key).alias("_row")
        )
        deduplicated = deduplicated.select("*", "_row.*")
    return deduplicated.select(*df.columns, *([count_as] if count_as else []))
