"""Tests for the quality rules and the k-NN classifier. The low-quality texts are synthetic."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake.llm import queries
from fundlake.llm.examples import sample_labelled_documents
from fundlake.llm.quality_classifier import (
    fit_quality_classifier,
    compute_term_frequencies,
)
from fundlake.llm.quality_rules import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality_rules,
)
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    FUNCTION_WORDS,
    EDGE_CASE_ROWS,
    make_documents,
    prose,
)

LABELS_SCHEMA = "doc_id long, label int"


def make_low_quality_texts(seed):
    """Return one text per defect: symbol noise, all caps, keyword list, numbers, repeated words."""
    words = prose(seed, 150).split()
    return [
        "### ".join(words),
        " ".join(words).upper(),
        " ".join(word for word in words if word not in FUNCTION_WORDS),
        " ".join(f"{word} {i * 7919 * 104729}" for i, word in enumerate(words)),
        " ".join(word for word in words[:10] for _ in range(10)),
    ]


def test_jensen_shannon_distance_of_equal_disjoint_and_missing_histograms(spark):
    pairs = [
        ([1, 3], [2, 6]),
        ([1, 0], [0, 5]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1, 1], None),
    ]
    df = make_df("one array<int>, other array<int>", pairs)
    actual = df.select(jensen_shannon_distance(df.one, df.other)).collect()
    overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert [value for (value,) in actual] == [
        0,
        1,
        pytest.approx(overlap_distance),
        None,
        None,
    ]


def test_rules_reject_low_quality_texts_and_keep_prose_of_varying_length(spark):
    clean_texts = [prose(seed, 50 + seed**2) for seed in range(40)]
    verdicts_df = evaluate_quality_rules(
        make_documents(*make_low_quality_texts(0), *clean_texts)
    )
    verdicts = collect_sorted_rows(verdicts_df, "doc_id", "base_failed", "kept")
    assert [row[1:] for row in verdicts[:5]] == [*[(False, False)] * 4, (True, False)]
    assert all(is_kept for _, _, is_kept in verdicts[5:])


def test_rules_use_per_language_references_when_available(spark):
    def make_foreign_text(seed):
        return " ".join(
            f"{word}q"[-4:] if len(word) < 5 else word for word in prose(seed).split()
        )

    rows = [(i, prose(i), "en") for i in range(15)]
    rows += [(i, make_foreign_text(i), "xx") for i in range(15, 30)]
    rows += [
        (30, make_foreign_text(30), "en"),
        (31, make_foreign_text(31), None),
        (32, make_foreign_text(32), "rare"),
    ]
    verdicts = evaluate_quality_rules(make_df(DOCS_SCHEMA, rows)).collect()
    assert [row.doc_id for row in verdicts if not row.kept] == [30]
    assert {row.doc_id for row in verdicts if row.word_distance is None} == {31, 32}


def test_rules_handle_edge_cases(odd_docs, no_docs):
    expected = [
        (doc_id, doc_id in (905, 907, 908, None) and bool(text))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(evaluate_quality_rules(odd_docs).select("doc_id", "kept"), expected)
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, is_kept in expected if is_kept],
    )
    assert drop_low_quality(no_docs).collect() == []


def test_sample_respects_size_limit_and_ignores_invalid_labels(odd_docs):
    label_rows = [
        (900, 1),
        (903, None),
        (904, 7),
        (908, 0),
        (908, 1),
        (None, 1),
        (5, 1),
        (907, 0),
    ]
    labels_df = make_df(LABELS_SCHEMA, label_rows)
    sample = collect_sorted_rows(sample_labelled_documents(odd_docs, labels_df, 10))
    assert sorted(row[1:] for row in sample) == [
        (0, prose("twin")),
        (1, ""),
        (1, prose("twin")),
    ]
    assert (
        collect_sorted_rows(
            sample_labelled_documents(odd_docs.repartition(3), labels_df, 2)
        )
        == sample[:2]
    )


def test_scores_match_weighted_knn_vote_including_ties(spark):
    positives = [*map(prose, range(30)), *[prose("copied")] * 9]
    negatives = [
        prose("copied"),
        *(text for seed in range(8) for text in make_low_quality_texts(seed)),
    ]
    labels_df = make_df(
        LABELS_SCHEMA, enumerate([1] * len(positives) + [0] * len(negatives))
    )
    model = fit_quality_classifier(make_documents(*positives, *negatives), labels_df)

    def compute_expected_score(text):
        vector = (
            compute_term_frequencies(pa.array([text]))[0].astype(float)
            @ model.projection
        )
        similarities = (model.vectors @ vector / np.linalg.norm(vector)).round(9)
        neighbour_mask = similarities >= sorted(similarities)[-7]
        return np.average(
            model.labels[neighbour_mask], weights=similarities[neighbour_mask]
        )

    texts = [
        prose("copied"),
        *make_low_quality_texts("new"),
        *map(prose, range(100, 400)),
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(make_documents(*texts).coalesce(1))
        )
    ]
    assert scores == pytest.approx(list(map(compute_expected_score, texts)))
    assert scores[0] == pytest.approx(0.9)
    assert max(scores[1:6]) < 0.7 and np.mean(np.array(scores[6:]) >= 0.7) > 0.95


def test_classifier_handles_edge_cases_and_empty_training_set(odd_docs, no_docs):
    labels_df = make_df(LABELS_SCHEMA, [(900, 1), (904, 0), (905, 1), (908, 1)])
    model = fit_quality_classifier(odd_docs, labels_df)
    scores = [row.score for row in model.score(odd_docs).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[:3] == [0.75] * 3
    assert model.score(no_docs).collect() == []
    empty_model = fit_quality_classifier(no_docs, labels_df)
    assert set(collect_sorted_rows(empty_model.score(odd_docs), "score")) == {(0.5,)}


def test_predicts_quality_of_held_out_documents(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    rows = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_rule_verdicts_match_stored_labels(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    verdicts_df = (
        queries.quality_verdicts(spark, data_dir)
        .where("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    assert (
        verdicts_df.agg(F.avg(F.expr("int(kept = (quality = 1))"))).first()[0] >= 0.99
    )
