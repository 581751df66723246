"""Feature preparation and deterministic model training for Spark ML."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.session import scratch_folder

ROWS_PER_TASK = 50_000
MAX_TASKS = 20_000


def fit_deterministically(
    estimator: Estimator, df: DataFrame, n_rows: int, *keys: str
) -> Model:
    """Fit a model that is independent of the input file layout and the cluster.

    Rows are repartitioned and sorted by their unique ``keys``, because seeded sampling and
    floating-point sums depend on partitioning and order. The model has no training summary.
    """
    n_partitions = min(1 + n_rows // ROWS_PER_TASK, MAX_TASKS)
    model = estimator.fit(
        df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    )
    # Save and reload to drop the training summary. It can reference the session, which is no
    # longer serializable once it has observed a metric.
    path = scratch_folder(df.sparkSession, "model")
    model.save(path)
    return type(model).load(path)


def build_feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric columns into a feature vector, replacing nulls with zero."""
    return array_to_vector(
        F.array(*(F.zeroifnull(value.cast("double")) for value in features))
    )


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to the range ``[-limit, limit]``, preserving nulls."""
    return F.signum(value) * F.least(F.abs(value), F.lit(limit))
