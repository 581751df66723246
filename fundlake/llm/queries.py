"""Corpus queries with production settings, each a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.decontamination import find_leaks
from fundlake.llm.language_model import score_documents
from fundlake.llm.near_duplicates import find_near_duplicate_groups
from fundlake.llm.packing import pack_documents
from fundlake.llm.quality_classifier import fit_quality_classifier
from fundlake.llm.quality_rules import evaluate_quality_rules
from fundlake.llm.site_templates import extract_main_text
from fundlake.llm.toxicity import ToxicityClassifier, fit_toxicity_classifier
from fundlake.llm.url_filters import evaluate_url_rules
from fundlake.session import create_local_dataframe
from fundlake.sources import storage

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.3
# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a self-attention model and a unigram model.

    Both models are trained on 90% of the documents; the rest are flagged as held out.
    """
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, _in_fold(0, of=10), get_tokenizer_path())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and their positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the length, repetition and language distribution rules."""
    return evaluate_quality_rules(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the k-NN classifier, holding out 25% from training."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_quality_classifier(
        docs, _read_training_labels(spark, data_dir, "quality")
    )
    return _to_predictions(classifier.score(docs), QUALITY_THRESHOLD)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(
        pack_for_training(read_table(spark, data_dir, "documents"))
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with site boilerplate removed."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict toxicity probabilities with the compression-based classifier, holding out 25%."""
    scores = build_toxicity_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _to_predictions(scores, TOXICITY_THRESHOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return evaluate_url_rules(read_table(spark, data_dir, "pages"), rules)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(
        storage.escape_glob(storage.join(data_dir, f"{name}.parquet"))
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def build_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Fit the toxicity classifier on the training split of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    return fit_toxicity_classifier(
        docs, _read_training_labels(spark, data_dir, "toxic")
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return the chunks with their token ids."""
    return pack_documents(
        docs, get_tokenizer_path(), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )


def build_packing_manifest(chunks: DataFrame) -> DataFrame:
    """Replace each chunk's token ids with their CRC32 checksum."""
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(2, of=4))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "score", predicted
    )
