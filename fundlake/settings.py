"""Session settings that tune partitioning and parallelism. They do not affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden through the Spark config key ``name``."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Approximate row count at which a key is too large for an ordered window in a single task.
HOT_KEY_ROWS = Setting("spark.fundlake.hotKeyRows", 50_000)
# Maximum number of rows of a hot key that are sorted together.
SLICE_ROWS = Setting("spark.fundlake.sliceRows", 1 << 18)
# Maximum number of bytes of a text file that a single task assembles into records or parses.
SLICE_BYTES = Setting("spark.fundlake.sliceBytes", 32 << 20)
# Number of fund buckets per month in a new report table. A refresh rewrites entire buckets,
# so aim for about 1 GB per bucket.
REPORT_BUCKETS = Setting("spark.fundlake.reportBuckets", 8)
# Maximum number of tasks that read from or write to a database concurrently.
DATABASE_CONNECTIONS = Setting("spark.fundlake.databaseConnections", 8)
# Approximate number of rows on each side of a tile in pairwise comparisons within a group.
TILE_ROWS = Setting("spark.fundlake.tileRows", 2_000)
