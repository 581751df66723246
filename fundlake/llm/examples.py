"""Sampling a bounded set of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.batches import sanitize_text
from fundlake.session import materialize


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``label``, ``text`` and the sampling key ``draw``.

    ``labels`` has ``doc_id`` and ``label``. The sampling key is a hash of the id, so the sample
    does not depend on partitioning. Labels other than 0 and 1, null ids and ids with no matching
    document are ignored. Duplicate ids resolve to their maximum label and maximum text.
    """
    sampled_labels_df = (
        labels.select("doc_id", F.col("label").cast("int"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = labelled_df.groupBy("draw", "label").agg(
        F.max(sanitize_text()).alias("text")
    )
    return materialize(sample_df, "examples")
