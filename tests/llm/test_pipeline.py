"""Tests that each pipeline stage applies its filter. The injected documents are synthetic."""

import corpus_pipeline
from fundlake.llm import queries
from fundlake.session import materialize
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_ROWS, prose, add_conflicting_columns


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    benchmark_text = queries.read_table(spark, data_dir, "benchmark").first().text
    bad_texts = {
        50: f"{prose('a')} idiot {prose('b', 20)} moron {prose('c', 20)} pathetic loser",
        51: "### ".join(prose("d").split()),
        52: prose(0, 2000) + " and more",
        53: f"{prose('e', 400)} {benchmark_text} {prose('f', 400)}",
    }
    clean_texts = {i: prose(i, 2000 // (i + 1)) for i in range(20)}
    rows = [
        *((doc_id, text, "en") for doc_id, text in (clean_texts | bad_texts).items()),
        *EDGE_CASE_ROWS,
    ]
    docs_df = input_df = add_conflicting_columns(make_df(DOCS_SCHEMA, rows)).coalesce(2)

    remaining_ids = [row[0] for row in rows]
    removed_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        removed_ids = remaining_ids
        remaining_ids = [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        for doc_id in remaining_ids:
            removed_ids.remove(doc_id)
        removed_by_stage.append(removed_ids)
    assert removed_by_stage == [
        [50],
        [None, 51, 900, 901, 902, 903, 904, 906],
        [52, 908, 908],
        [53],
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert collect_sorted_rows(packed_df.where("start = 0"), "doc_id") == list(
        zip(remaining_ids)
    )


def test_every_stage_handles_empty_input(spark, no_docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, data_dir).collect() == []


def test_pipeline_packs_high_quality_stored_documents(spark, data_dir):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    labels = queries.read_table(spark, data_dir, "labels").collect()
    is_packed = [
        row.doc_id in packed_ids for row in labels if row.quality and not row.toxic
    ]
    assert sum(is_packed) > 0.75 * len(is_packed)
    assert not any(row.doc_id in packed_ids for row in labels if not row.quality)
