"""Ordered window operations that stay parallel under key skew.

A standard window sorts all rows of a key in one task. A sliced :class:`Series` splits each key into
consecutive slices and processes them independently. Only the state needed from earlier slices, an
aggregate or a few boundary rows, is carried forward. The results are the same either way, and
:func:`apply_over_series` slices only the hot keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundlake.operators.columns import union_all
from fundlake.operators.skew import HotKeys
from fundlake.settings import SLICE_ROWS

SeriesTransform = Callable[[DataFrame, "Series"], DataFrame]


@dataclass(frozen=True)
class Series:
    """A window definition partitioned by ``keys`` and sorted by ``order``.

    ``slices`` are non-null columns, coarsest first, that are non-decreasing in that order. Without
    slices, each key is a single window partition.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    slices: tuple[str, ...] = ()

    @property
    def window(self) -> WindowSpec:
        """The ordered window over each slice, or over each key if there are no slices."""
        return Window.partitionBy(*self.slices, *self.keys).orderBy(*self.order)

    def then_by(self, sort_col: str) -> Series:
        """Return a copy of this series with ``sort_col`` as an additional tie-breaker."""
        return replace(self, order=(*self.order, sort_col))

    def running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_func: Callable[[str], Column],
        until: int = Window.currentRow,
    ) -> DataFrame:
        """Add a running ``sum``, ``min`` or ``max`` of ``value`` per key.

        The window frame ends at row offset ``until``. Each slice is seeded with an extra row
        holding the aggregate of all preceding slices.
        """
        df = df.withColumn(output_col, value)
        running_window = self.window.rowsBetween(Window.unboundedPreceding, until)
        if not self.slices:
            return df.withColumn(output_col, agg_func(output_col).over(running_window))

        slice_aggregates = df.groupBy(*self.slices, *self.keys).agg(
            agg_func(output_col).alias(output_col)
        )
        parent_series = Series(self.keys, self.slices[-1:], self.slices[:-1])
        seed_rows = parent_series.running(
            slice_aggregates, output_col, F.col(output_col), agg_func, until=-1
        )
        # If both sides were partitioned by key, Spark would reuse that and not distribute slices.
        seeded = union_all(
            [df.withColumn("_is_row", F.lit(True)), seed_rows.hint("rebalance")]
        )
        result = agg_func(output_col).over(
            running_window.orderBy(F.asc_nulls_first("_is_row"), *self.order)
        )
        return seeded.withColumn(output_col, result).where("_is_row").drop("_is_row")

    def looking_back(
        self,
        df: DataFrame,
        lookback: int,
        transform: SeriesTransform,
        thin: SeriesTransform | None = None,
    ) -> DataFrame:
        """Apply a ``transform`` that depends on at most ``lookback`` preceding rows.

        ``transform`` receives an unsliced series and must pass unknown columns through. Within a
        slice, its result is correct for all but the first ``lookback`` rows. Those are computed in
        the next coarser slice, using the boundary rows of adjacent slices. ``thin`` may pre-filter
        rows of a slice that affect no result; ``lookback`` then counts only the remaining rows.
        """
        if not self.slices:
            return transform(df, self)

        is_pending = F.col("_pending")
        at_start = F.col("_at_start")
        at_end = F.col("_at_end")
        df = df.withColumn("_pending", F.lit(True))
        results = []
        for depth in range(len(self.slices), 0, -1):
            subseries = Series((*self.slices[:depth], *self.keys), self.order)
            df = df.repartition(*subseries.keys)
            df = (thin(df, subseries) if thin else df).withColumns(
                {
                    "_at_start": F.row_number().over(subseries.window) <= lookback,
                    "_at_end": F.lead(is_pending, lookback)
                    .over(subseries.window)
                    .isNull(),
                }
            )
            results.append(transform(df, subseries).where(is_pending & ~at_start))
            df = df.where(at_start | at_end).withColumn(
                "_pending", is_pending & at_start
            )
        results.append(transform(df, Series(self.keys, self.order)).where(is_pending))
        return union_all(results).drop("_pending", "_at_start", "_at_end")


def bucket_number(value: Column, width: int) -> Column:
    """Return a bucket id shared by at most ``width`` consecutive integers."""
    return F.shiftright(value, width.bit_length() - 1)


def apply_over_series(
    df: DataFrame, hot: HotKeys, date_col: str, transform: SeriesTransform
) -> DataFrame:
    """Apply ``transform`` per key, ordered by the non-null ``date_col`` and then by row id.

    ``hot`` names the key column and the unique integer row id column. Hot keys are sliced by date
    and id range; all other keys use a single regular shuffle.
    """
    series = Series((hot.key,), (date_col, hot.row_id))
    if not hot:
        return transform(df, series)

    id_range = bucket_number(F.col(hot.row_id), SLICE_ROWS.of(df.sparkSession))
    hot_rows, other_rows = (subset.select(*df.columns) for subset in hot.split(df))
    hot_rows = hot_rows.withColumn("_id_range", id_range)
    hot_result = transform(
        hot_rows, replace(series, slices=(date_col, "_id_range"))
    ).drop("_id_range")
    return transform(other_rows, series).unionByName(hot_result)


def add_previous_value(
    df: DataFrame, series: Series, value_col: str, output_col: str
) -> DataFrame:
    """Add ``value_col`` lagged by one row. The first row of each key gets null."""

    def add_lag(df: DataFrame, subseries: Series) -> DataFrame:
        return df.withColumn(output_col, F.lag(value_col).over(subseries.window))

    return series.looking_back(df, 1, add_lag)


def add_moving_average(
    df: DataFrame,
    series: Series,
    value_col: str,
    output_col: str,
    n_rows: int = 7,
    divide: Callable[[Column, Column], Column] = F.try_divide,
) -> DataFrame:
    """Add the trailing average of ``value_col`` over up to ``n_rows`` rows, ignoring nulls.

    The window only sums and counts. ``divide`` runs afterwards, in generated code, and may round.
    """

    def add_average(df: DataFrame, subseries: Series) -> DataFrame:
        window = subseries.window.rowsBetween(1 - n_rows, 0)
        aggs = {
            "_sum": F.sum(value_col).over(window),
            "_count": F.count(value_col).over(window),
        }
        return (
            df.withColumns(aggs)
            .withColumn(output_col, divide(*map(F.col, aggs)))
            .drop(*aggs)
        )

    return series.looking_back(df, n_rows - 1, add_average)


def add_running_max(
    df: DataFrame, series: Series, value_col: str, output_col: str
) -> DataFrame:
    """Add the running maximum of ``value_col``, including the current row and ignoring nulls."""
    return series.running(df, output_col, F.col(value_col), F.max)
