"""Date-indexed vectors of fund returns, for analyses that use linear algebra."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.analytics.history import (
    DAILY_RETURN,
    get_daily_quotes,
    compute_plausible_returns,
)
from fundlake.functions.numbers import has_multiple_values
from fundlake.schemas import REPORT_DATE, FUND

MIN_VECTOR_DAYS = 60


def build_return_histories(facts: DataFrame) -> DataFrame:
    """Collect ``days`` and ``returns`` arrays per fund, excluding short or constant histories.

    Days are counted from the Unix epoch. The arrays hold at most one entry per calendar day.
    """
    point = F.struct(
        F.unix_date(REPORT_DATE).alias("days"), F.col(DAILY_RETURN).alias("returns")
    )
    histories = (
        compute_plausible_returns(get_daily_quotes(facts))
        .groupBy(FUND)
        .agg(
            F.sort_array(F.collect_list(point)).alias("points"),
            has_multiple_values(DAILY_RETURN).alias("varies"),
        )
    )
    valid_histories = histories.where(
        F.col("varies") & (F.size("points") >= MIN_VECTOR_DAYS)
    )
    return valid_histories.select(FUND, "points.days", "points.returns")


class ReturnMatrix(NamedTuple):
    """A batch of :func:`build_return_histories` output, with a row per fund and a column per day."""

    days: np.ndarray
    # Returns minus their fund's mean; zero where ``present`` is false.
    centred: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, histories: pa.Table | pa.RecordBatch) -> ReturnMatrix:
        lengths = pc.list_value_length(histories["days"]).to_numpy()
        returns = pc.list_flatten(histories["returns"]).to_numpy()
        days, col_idx = np.unique(
            pc.list_flatten(histories["days"]).to_numpy(), return_inverse=True
        )
        row_idx = np.repeat(np.arange(len(lengths)), lengths)
        centred = np.zeros((len(lengths), len(days)))
        present = np.zeros(centred.shape, dtype=bool)
        centred[row_idx, col_idx] = (
            returns - (np.bincount(row_idx, returns) / lengths)[row_idx]
        )
        present[row_idx, col_idx] = True
        return cls(days, centred, present)

    def unit_vectors(self) -> np.ndarray:
        """Return the centred rows scaled to unit length."""
        return self.centred / np.linalg.norm(self.centred, axis=1, keepdims=True)
