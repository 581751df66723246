"""Test the attention model and corpus scores against naive reference implementations."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.llm import queries
from fundlake.llm.attention import Architecture, AttentionModel
from fundlake.llm.language_model import score_documents
from fundlake.llm.unigrams import UnigramModel
from fundlake.session import materialize
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, split_lowercase_words, prose

SMALL_ARCHITECTURE = Architecture(
    context=5, overlap=2, width=4, n_classes=4, n_embeddings=8, batch_windows=3
)
END_TOKEN_ID = 11


@pytest.fixture
def model():
    untrained = AttentionModel.untrained(
        np.arange(END_TOKEN_ID + 1) ** 2, SMALL_ARCHITECTURE
    )
    parameters = np.random.default_rng(1).normal(size=len(untrained.parameters))
    return replace(untrained, parameters=parameters)


def next_id_probabilities(model, context):
    weights = model.architecture.unpack(model.parameters)
    embeddings = weights.embedding[model.embedding_of[context]]
    bias = weights.position_bias[len(context) - 1, : len(context)]
    attention = np.exp(embeddings @ (embeddings[-1] @ weights.query_key) + bias)
    hidden = np.tanh(
        embeddings[-1] + attention / attention.sum() @ embeddings @ weights.value
    )
    exp_logits = np.exp(weights.class_weight @ hidden + weights.class_bias[:, 0])
    return (exp_logits / exp_logits.sum())[
        model.class_of
    ] * 10**model.log10_within_class


def reference_unigram_scores(texts, training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), counts.total(), score


def test_next_token_probabilities_sum_to_one(model):
    assert next_id_probabilities(model, [END_TOKEN_ID, 3, 7]).sum() == pytest.approx(1)


def test_overlapping_windows_score_each_token_once_without_lookahead(model):
    rng = np.random.default_rng(2)
    sequences = [
        rng.integers(END_TOKEN_ID, size=length).tolist() for length in (*range(13), 40)
    ]

    def reference_log_probs(sequence):
        tokens = [END_TOKEN_ID, *sequence, END_TOKEN_ID]
        start = 0
        for i in range(1, len(tokens)):
            start += (SMALL_ARCHITECTURE.context - SMALL_ARCHITECTURE.overlap) * (
                i - start > SMALL_ARCHITECTURE.context
            )
            yield math.log10(next_id_probabilities(model, tokens[start:i])[tokens[i]])

    token_ids = np.array(sum(sequences, []))
    offsets = np.cumsum([0, *map(len, sequences)])
    expected = [sum(reference_log_probs(sequence)) for sequence in sequences]
    assert model.log10_probabilities(token_ids, offsets) == pytest.approx(expected)


def test_gradient_matches_finite_differences(model):
    windows = np.random.default_rng(3).integers(
        END_TOKEN_ID + 1, size=(2, SMALL_ARCHITECTURE.context + 1)
    )

    def compute_loss(delta):
        perturbed = replace(model, parameters=model.parameters + delta)
        examples = [
            (window[:i], window[i]) for window in windows for i in range(1, len(window))
        ]
        return -np.mean(
            [
                np.log(next_id_probabilities(perturbed, context)[target])
                for context, target in examples
            ]
        )

    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in np.eye(len(model.parameters)) * 1e-6
    ]
    actual = model.gradient(SMALL_ARCHITECTURE.unpack(model.parameters), windows)
    assert actual == pytest.approx(expected, abs=1e-6)


def test_training_learns_pattern_requiring_attention():
    # Each sequence repeats four random tokens, so the token three positions back predicts the next.
    sequences = np.tile(np.random.default_rng(4).integers(8, size=(4000, 4)), 25)
    offsets = np.arange(len(sequences) + 1) * sequences.shape[1]
    untrained = AttentionModel.untrained(np.array([12] * 8 + [1]), Architecture())
    trained = untrained.trained_on(sequences[100:].ravel(), offsets[:-100])
    held_out = sequences[:100].ravel(), offsets[:101]
    before, after = (
        model.log10_probabilities(*held_out).mean() for model in (untrained, trained)
    )
    assert after > 0.3 * before


def test_edge_case_rows_get_exact_counts_and_finite_scores(odd_docs, encode):
    scores_df = score_documents(
        odd_docs, F.col("doc_id").isin(903, 904), queries.get_tokenizer_path()
    )
    doc_ids, texts, _ = zip(*EDGE_CASE_ROWS)
    training_texts = [
        text for doc_id, text, _ in EDGE_CASE_ROWS if doc_id not in (903, 904)
    ]
    expected = [
        (doc_id, doc_id in (903, 904), *unigram_stats, len(encode(text)) + 1)
        for doc_id, text, unigram_stats in zip(
            doc_ids, texts, reference_unigram_scores(texts, training_texts)
        )
    ]
    scores_df = materialize(scores_df, "scores")
    assert_rows(scores_df.drop("score"), expected)
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scores_df, "score")
    )


@pytest.mark.parametrize("n_frequent", [0, 12])
def test_unigram_scores_are_independent_of_broadcast_vocabulary_size(spark, n_frequent):
    texts = [prose(seed) for seed in range(6)]
    docs_df = make_documents(*texts).coalesce(2)
    unigram_model = UnigramModel.count(docs_df.where("doc_id < 4"), n_frequent)
    counts_df = docs_df.select(
        F.col("doc_id").alias("row_id"),
        unigram_model.tally(docs_df.text).alias("tally"),
    )
    expected = [
        (n_tokens, n_known, score)
        for n_tokens, n_known, _, score in reference_unigram_scores(texts, texts[:4])
    ]
    assert len(unigram_model.frequent.value[0]) <= n_frequent
    assert_rows(unigram_model.score(counts_df).drop("row_id", "tally"), expected)


def test_model_is_independent_of_partitioning_and_held_out_texts(spark):
    texts = [prose(seed) for seed in range(30)]

    def compute_scores(held_out_text, n_partitions):
        docs_df = make_documents(held_out_text, *texts).repartition(n_partitions)
        scores_df = score_documents(
            docs_df,
            docs_df.doc_id == 0,
            queries.get_tokenizer_path(),
            SMALL_ARCHITECTURE,
            2_000,
        )
        return scores_df.where("NOT held_out").select("doc_id", F.round("score", 3))

    assert_rows(
        compute_scores("one thing", 1), compute_scores("another " * 500, 2).collect()
    )


def test_handles_empty_input_and_empty_training_set(no_docs):
    assert (
        score_documents(no_docs, F.lit(False), queries.get_tokenizer_path()).collect()
        == []
    )
    (row,) = score_documents(
        make_documents("a b"), F.lit(True), queries.get_tokenizer_path()
    ).collect()
    assert row[:6] == (0, True, 3, 0, 0, pytest.approx(0)) and row.score < 0


def test_model_outperforms_subword_unigram_baseline_on_held_out_documents(
    spark, data_dir, encode
):
    held_out = (
        queries.language_model_scores(spark, data_dir).where("held_out").collect()
    )
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    counts = Counter(token for row in held_out for token in encode(texts[row.doc_id]))
    best_unigram_score = sum(
        n * math.log10(n / counts.total()) for n in counts.values()
    )
    assert sum(row.score for row in held_out) > 0.95 * best_unigram_score
