"""Scoring documents with a self-attention language model that is trained on the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm import batches
from fundlake.llm.attention import Architecture, AttentionModel
from fundlake.llm.dealing import assign_hash_groups, expand_sorted_group
from fundlake.llm.subwords import SubwordEncoder
from fundlake.llm.unigrams import UnigramModel
from fundlake.session import materialize

# Factor by which the number of shards grows from one training round to the next.
_WAVE_GROWTH = 6
# Parameters are averaged in fixed point so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1 << 20


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_path: str,
    architecture: Architecture = Architecture(),
    subwords_per_shard: int = 1_000_000,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document's full text.

    Returns one row per input row, including duplicates:

    - ``doc_id`` (nullable) and ``held_out`` (null is treated as false);
    - ``n_tokens``: the number of words in the text, plus the end-of-text token;
    - ``n_known``: the number of those tokens seen in training;
    - ``train_tokens``: the total number of training tokens;
    - ``base_score``: the text's log10 probability under the unigram model;
    - ``score`` and ``n_subwords``: the attention model's log10 probability of the text's subwords
      and end-of-text token, and their count.

    A null text is treated as empty and has only the end-of-text token. With no training documents,
    the untrained model is used. Empty input returns no rows. Other columns are ignored.
    """
    docs = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    unigram_model = UnigramModel.count(docs.where(~F.col("held_out")))
    encoder = SubwordEncoder(tokenizer_path)
    id_dtype = np.min_scalar_type(encoder.size)
    broadcast_encoder = batches.broadcast_with_class(docs.sparkSession, encoder)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_encoder.value.encode(texts)
        return batches.to_binary(ids.astype(id_dtype), offsets)

    ids = batches.map_chunks(
        batches.sanitize_text(), encode, "binary", batches.LARGE_CHUNK_BYTES
    )
    encoded_df = docs.withColumns(
        {"ids": ids, "tally": unigram_model.tally(F.col("text"))}
    ).drop("text")
    encoded_df = materialize(
        encoded_df.withColumn("row_id", F.monotonically_increasing_id()), "encoded"
    )

    train_df = encoded_df.where(~F.col("held_out")).select("doc_id", "ids")
    model = train_model(train_df, encoder.size, architecture, subwords_per_shard)

    def score(encoded_texts: pa.Array) -> pa.Array:
        ids, offsets = batches.from_binary(encoded_texts, id_dtype)
        scores = model.log10_probabilities(ids, offsets)
        return batches.to_struct_array(score=scores, n_subwords=np.diff(offsets) + 1)

    model_scores = batches.map_chunks(
        F.col("ids"), score, "score double, n_subwords long"
    )
    return unigram_model.score(encoded_df.withColumn("network", model_scores)).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "network.*",
    )


def train_model(
    encoded_df: DataFrame,
    vocab_size: int,
    architecture: Architecture,
    subwords_per_shard: int,
) -> AttentionModel:
    """Train for one epoch on rows of ``doc_id`` and binary-encoded token ``ids``.

    Documents are hash-partitioned into shards of about ``subwords_per_shard`` subwords. In each
    round, shards train in parallel from the same parameters, and their average initializes the
    next round. Round sizes grow geometrically, so few rounds are needed at any scale. The model
    does not depend on input partitioning.
    """
    id_dtype = np.min_scalar_type(vocab_size)
    counts = _count_ids(encoded_df, vocab_size, id_dtype)
    model = AttentionModel.untrained(counts, architecture)
    n_shards = math.ceil(counts.sum() / subwords_per_shard)
    sharded_df = assign_hash_groups(
        encoded_df.select("doc_id", "ids"), "shard", max(n_shards, 1)
    ).drop("doc_id")
    first_shard, round_size = 0, 1
    while first_shard < n_shards:
        round_df = sharded_df.where(
            F.col("shard").between(first_shard, first_shard + round_size - 1)
        )
        model = _train_round(model, round_df, id_dtype)
        first_shard = first_shard + round_size
        round_size = round_size * _WAVE_GROWTH
    return model


def _count_ids(
    encoded_df: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Return the count of each token id, with the number of documents as the last element."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in record_batches:
            counts[vocab_size] += len(batch)
            for chunk in batches.iter_chunks(batch["ids"], batches.SMALL_CHUNK_BYTES):
                counts += np.bincount(
                    batches.from_binary(chunk, id_dtype)[0], minlength=vocab_size + 1
                )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"at": seen_ids, "value": counts[seen_ids]})

    return _sum_vectors(
        encoded_df.select("ids").mapInArrow(count_partition, "at long, value long"),
        vocab_size + 1,
    )


def _train_round(
    model: AttentionModel, round_df: DataFrame, id_dtype: np.dtype
) -> AttentionModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        encoded_texts = expand_sorted_group(shard, "place")["ids"].combine_chunks()
        shard_model = model.trained_on(*batches.from_binary(encoded_texts, id_dtype))
        # Append a 1 so the last element of the sum counts the shards.
        values = np.rint(
            np.append(shard_model.parameters, 1) * _FIXED_POINT_SCALE
        ).astype(np.int64)
        return pa.table({"at": np.arange(len(values)), "value": values})

    parameters_df = round_df.groupBy("shard").applyInArrow(
        train_shard, "at long, value long"
    )
    sums = _sum_vectors(parameters_df, len(model.parameters) + 1)
    if not sums[-1]:
        return model
    return replace(model, parameters=(sums[:-1] / sums[-1]).astype(np.float32))


def _sum_vectors(entries_df: DataFrame, size: int) -> np.ndarray:
    """Sum ``value`` by index ``at`` on the executors and collect a vector of length ``size``."""
    sums = entries_df.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size, np.int64)
    vector[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return vector
