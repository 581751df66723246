"""Hash-partition documents into task-sized groups, avoiding skew from duplicate rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_hash_groups(docs_df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Add a row hash (``place``), group id (``group_col``) and count in that group (``copies``).

    Duplicate rows share a hash, so they are counted first and spread evenly across groups. That
    shuffle is skipped if ``doc_id`` is unique. Group assignment does not depend on partitioning.
    """
    hashed_df = docs_df.withColumn("place", F.xxhash64(*docs_df.columns))
    group_id = F.pmod("place", F.lit(n_groups))
    if docs_df.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        return hashed_df.withColumns(
            {group_col: group_id, "copies": F.lit(1).cast("long")}
        )
    n_salts = F.least("count", F.lit(n_groups))
    salt = F.col("part")
    copies = F.ceil((F.col("count") - salt) / n_salts)
    return (
        hashed_df.groupBy(*hashed_df.columns)
        .count()
        .withColumn("part", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .withColumns({group_col: (group_id + salt) % n_groups, "copies": copies})
        .drop("count", "part")
    )


def expand_sorted_group(group: pa.Table, *sort_cols: str) -> pa.Table:
    """Sort one group from :func:`assign_hash_groups` and repeat each row ``copies`` times."""
    indices = pc.sort_indices(
        group, [(name, "ascending") for name in sort_cols]
    ).to_numpy()
    return group.take(np.repeat(indices, group["copies"].to_numpy()[indices]))
