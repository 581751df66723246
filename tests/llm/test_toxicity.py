"""Tests for the compression-based toxicity classifier. The insults are synthetic."""

import random

import pytest

from fundlake.llm import queries
from fundlake.llm.toxicity import fit_toxicity_classifier
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, prose

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["blargwit", "zuggfink", "zuggfinks", "quexbub", "wyrgle"]


def abusive(seed, insults=INSULTS):
    rng = random.Random(seed)
    words = prose(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def score_texts(classifier, texts):
    return [
        row.score
        for row in classifier.score(make_documents(*texts).coalesce(1)).collect()
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    # Include many near-duplicates of one toxic text that also contains rare but benign words.
    near_duplicates = [f"{abusive('viral')} jujube fjord glyph {i}" for i in range(20)]
    toxic = [*map(abusive, range(40)), *near_duplicates]
    benign = list(map(prose, range(100, 300)))
    labels_df = make_df(LABELS_SCHEMA, enumerate([1] * len(toxic) + [0] * len(benign)))
    return fit_toxicity_classifier(make_documents(*toxic, *benign), labels_df)


def test_detects_insults_regardless_of_case_inflection_or_position(classifier):
    texts = [
        abusive("new"),
        abusive("shouted", ["BLARGWIT!!", "(Quexbub)"]),
        abusive("inflected", ["blargwits", "quexbuby"]),
        f"{prose('before', 30_000)} {abusive('late')} {abusive('later')}",
    ]
    assert min(score_texts(classifier, texts)) >= 0.3


def test_benign_text_and_rare_words_from_near_duplicates_are_not_flagged(classifier):
    texts = [
        *map(prose, range(500, 550)),
        abusive("rare", ["jujube", "fjord", "glyph"]),
    ]
    assert max(score_texts(classifier, texts)) < 0.3


def test_edge_case_rows_are_scored_and_preserved(classifier, odd_docs, no_docs):
    scores = [row.score for row in classifier.score(odd_docs).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.3 for score in scores
    )
    mixed_df = odd_docs.unionByName(
        make_documents(abusive("new")), allowMissingColumns=True
    )
    filtered_df = classifier.drop_toxic(mixed_df, 0.3)
    assert (filtered_df.columns, filtered_df.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_ROWS),
    )
    assert classifier.score(no_docs).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(900, 0), (902, 0), (904, 0), (908, 0), (None, 1)]]
)
def test_flags_nothing_without_toxic_training_examples(odd_docs, labels):
    model = fit_toxicity_classifier(odd_docs, make_df(LABELS_SCHEMA, labels))
    assert all(row.score < 0.3 for row in model.score(odd_docs).collect())


def test_predicts_toxicity_of_held_out_documents(spark, large_data_dir):
    labels_df = queries.read_table(spark, large_data_dir, "labels")
    scores_df = queries.toxicity_scores(spark, large_data_dir).where("held_out")
    outcomes = collect_sorted_rows(
        scores_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp >= 0.88 * (tp + fn) and tp >= 0.95 * (tp + fp) > 0
