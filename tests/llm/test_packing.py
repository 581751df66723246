"""Test that sequence packing preserves all tokens, minimizes padding and balances cost."""

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from fundlake.llm import queries
from fundlake.llm.packing import (
    AttentionCost,
    assemble_sequences,
    pack_documents,
    place_documents,
)
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_ROWS, make_documents, prose


def sum_contiguous_spans(spans):
    """Return the total span length per key, asserting that its spans are contiguous from 0."""
    end_offsets = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return end_offsets


@given(st.lists(st.integers(1, 50), min_size=1, max_size=40), st.integers(1, 20))
def test_packs_each_token_once_into_fewest_sequences(sizes, capacity):
    pieces = list(place_documents(np.array(sizes), capacity, AttentionCost(1, 0.5)))
    assert sum_contiguous_spans(piece[:3] for piece in pieces) == dict(enumerate(sizes))
    sequence_lengths = sum_contiguous_spans(
        (piece.sequence, piece.offset, piece.length) for piece in pieces
    )
    assert (
        max(sequence_lengths.values())
        <= capacity
        > len(sequence_lengths) * capacity - sum(sizes)
    )


def test_assigns_document_to_lowest_cost_sequence_not_shortest():
    def assign_sequences(cost):
        return [
            piece.sequence
            for piece in place_documents(np.array([7, 4, 4, 2]), 10, cost)
        ]

    assert assign_sequences(AttentionCost(1, 0)) == [0, 1, 1, 0]
    assert assign_sequences(AttentionCost(1, 1)) == [0, 1, 1, 1]


def test_snapshot_documents_can_be_reconstructed_from_pieces(spark, data_dir, encode):
    docs = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in docs
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum_contiguous_spans(piece[:3] for piece in pieces) == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for doc_id, start, length, checksum, n_tokens, *_ in pieces:
        assert (checksum, n_tokens) == (
            zlib.crc32(tokens_by_doc[doc_id][start : start + length]),
            len(tokens_by_doc[doc_id]),
        )
    sequence_lengths = sum_contiguous_spans(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert (
        max(sequence_lengths.values()) == 2048
        and np.mean(list(sequence_lengths.values())) > 0.99 * 2048
    )


def test_padded_sequences_preserve_tokens_of_edge_case_rows(odd_docs, no_docs, encode):
    pad_token_id = 60_000
    pieces_df = pack_documents(
        odd_docs, queries.get_tokenizer_path(), 1, pool_bytes=500_000
    )
    sequences = assemble_sequences(pieces_df, pad_token_id).collect()
    token_ids = np.array([np.frombuffer(row.ids, "<u4") for row in sequences])
    assert token_ids.shape[1] == 2048
    assert (token_ids != pad_token_id).sum(axis=1).tolist() == [
        sum(row.lengths) for row in sequences
    ]
    expected = sorted(
        token for _, text, _ in EDGE_CASE_ROWS for token in [*encode(text), 1]
    )
    assert np.sort(token_ids[token_ids != pad_token_id]).tolist() == expected
    assert pack_documents(no_docs, queries.get_tokenizer_path(), 1).collect() == []


def test_packing_is_independent_of_partitioning_even_with_ties(spark):
    docs_df = make_documents(*(prose(seed % 7, 30) for seed in range(60)))
    baseline_df, repartitioned_df = (
        pack_documents(
            df, queries.get_tokenizer_path(), 1, capacity=128, pool_bytes=4_000
        )
        for df in (docs_df, docs_df.orderBy(docs_df.doc_id.desc()).repartition(3))
    )
    assert_rows(baseline_df, repartitioned_df.collect())


def test_heavily_duplicated_row_is_spread_across_pools_without_token_loss(
    spark, encode
):
    text = prose("viral", 5)
    docs_df = make_df(DOCS_SCHEMA, [(None, text, "en")] * 90)
    pieces = pack_documents(
        docs_df, queries.get_tokenizer_path(), 1, pool_bytes=1_000
    ).collect()
    sequence_lengths = sum_contiguous_spans(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    n_tokens = len(encode(text)) + 1
    assert (
        sum(sequence_lengths.values()) == 90 * n_tokens
        and max(sequence_lengths.values()) <= 15 * n_tokens
    )
