"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.session import materialize
from fundlake.settings import HOT_KEY_ROWS

# Approximate number of salt buckets per join, allocated to hot keys in proportion to row count.
SALT_BUCKETS = 2_048
# Broadcast the hot key table up to this size. A larger one uses a regular join.
BROADCAST_BYTES = 16 << 20
# Expected number of sampled rows for a key right at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 100


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the non-null column ``key``, in rows uniquely identified by ``row_id``.

    ``listed`` holds each hot key and its salt count, or is None if there are none. Hot keys only
    affect partitioning, so a misclassified key hurts performance but never changes a result.
    """

    key: str
    row_id: str
    listed: DataFrame | None = None

    @classmethod
    def find(cls, rows: DataFrame, key: str, row_id: str) -> HotKeys:
        """Detect hot keys from a sample of the key column. Evaluated eagerly."""
        threshold = HOT_KEY_ROWS.of(rows.sparkSession)
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
        sample_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
        hot_keys = sample_counts.where(F.col("count") > threshold * fraction)
        row_bytes = F.octet_length(F.col(key).cast("string")) + 32
        total_count, n_bytes = hot_keys.agg(F.sum("count"), F.sum(row_bytes)).first()
        if not total_count:
            return cls(key, row_id)
        n_salts = (
            F.ceil(SALT_BUCKETS * F.col("count") / total_count)
            .cast("int")
            .alias("_n_salts")
        )
        salt_counts = materialize(hot_keys.select(key, n_salts), "hot-keys")
        return cls(
            key,
            row_id,
            F.broadcast(salt_counts) if n_bytes <= BROADCAST_BYTES else salt_counts,
        )

    def __bool__(self) -> bool:
        return self.listed is not None

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a hot key and all others."""
        return tuple(
            rows.join(self.listed, self.key, how) for how in ("left_semi", "left_anti")
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Perform a salted inner or left join that distributes each hot key across many tasks.

        Hot key rows are salted and their ``lookup`` rows are replicated once per salt. Unlike
        Spark's skew handling, this also works when an aggregation or window on the key follows.
        """
        join_keys = [self.key, *extra_keys]
        if not self:
            return rows.join(lookup, join_keys, how)
        rows, lookup = (
            side.join(self.listed, self.key, "left") for side in (rows, lookup)
        )
        n_salts = F.coalesce("_n_salts", F.lit(1))
        salted = rows.withColumn("_salt", F.pmod(F.hash(self.row_id), n_salts))
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*join_keys, "_salt"], how).drop(
            "_salt", "_n_salts"
        )
