"""Pipeline that filters raw documents in four stages and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables described in
:mod:`fundlake.llm.queries`. The filters preserve their input columns, and every stage handles
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.llm import queries
from fundlake.llm.decontamination import drop_contaminated
from fundlake.llm.near_duplicates import drop_near_duplicates
from fundlake.llm.quality_rules import drop_low_quality
from fundlake.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on labelled data. Keep null and empty texts."""
    return queries.build_toxicity_classifier(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or an outlier for its language."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the smallest id per group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Keep null and empty texts."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence segment. Null or empty text becomes a single EOS token."""
    return queries.build_packing_manifest(queries.pack_for_training(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
