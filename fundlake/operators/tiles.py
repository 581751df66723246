"""Tiled pairwise comparison within groups, without materializing a row per pair."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.session import materialize
from fundlake.settings import TILE_ROWS


def compare_in_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    compare: Callable[[pa.Table, int], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare every pair of rows within a group exactly once and return the combined results.

    Large groups are hashed by ``member_col`` into tiles of about ``spark.fundlake.tileRows`` rows,
    and each pair of tiles is processed independently. This bounds memory per task and distributes
    skewed groups across the cluster. ``compare(table, split)`` must compare ``table[:split]`` with
    ``table[split:]`` or, if ``split`` is 0, all rows with each other. ``df`` is read twice.
    """
    group_sizes = df.groupBy(*group_cols).count().where(F.col("count") > 1)
    n_tiles = F.ceil(F.col("count") / TILE_ROWS.of(df.sparkSession))
    tiled = (
        df.join(materialize(group_sizes, "group-sizes"), list(group_cols))
        .withColumn("_tile", F.pmod(F.xxhash64(member_col), n_tiles))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"_low": F.least("_tile", "_other"), "_high": F.greatest("_tile", "_other")}
        )
        .drop("count", "_other")
    )

    def compare_tiles(table: pa.Table) -> pa.Table:
        if table["_low"][0] == table["_high"][0]:
            return compare(table, 0)
        n_low = pc.sum(pc.equal(table["_tile"], table["_low"])).as_py()
        return compare(table.sort_by("_tile"), n_low or len(table))

    return tiled.groupBy(*group_cols, "_low", "_high").applyInArrow(
        compare_tiles, schema
    )
