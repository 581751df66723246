"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fundlake.llm import queries
from fundlake.llm.near_duplicates import (
    build_bucket_masks,
    drop_near_duplicates,
    find_hamming_components,
    find_near_duplicate_groups,
)
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    split_lowercase_words,
    get_physical_plan,
    prose,
)


def reference_simhash(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Label each fingerprint with the lowest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def reference_duplicate_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_simhash(row[1]) for row in rows]
    labeled_rows = zip(
        rows, fingerprints, reference_connected_components(fingerprints, 4)
    )
    return [
        (row[0], f"{fingerprint:016x}", rows[root][0])
        for row, fingerprint, root in labeled_rows
    ]


def test_snapshot_document_groups_match_brute_force(spark, data_dir):
    expected = reference_duplicate_groups(
        queries.read_table(spark, data_dir, "documents").collect()
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    assert_rows(queries.simhash_groups(spark, data_dir), expected)


def test_edge_case_groups_match_brute_force(odd_docs, no_docs):
    assert_rows(
        find_near_duplicate_groups(odd_docs), reference_duplicate_groups(EDGE_CASE_ROWS)
    )
    assert find_near_duplicate_groups(no_docs).collect() == []


@pytest.mark.parametrize("n_fingerprints", [10, 10**6, 10**11])
def test_four_bit_flips_leave_at_least_one_mask_unaffected(n_fingerprints):
    masks = build_bucket_masks(n_fingerprints, 4).view(np.uint64)
    bit_flips = [
        sum(1 << bit for bit in bits) for bits in combinations(range(0, 64, 3), 4)
    ]
    assert ((np.array(bit_flips, np.uint64)[:, None] & masks) == 0).any(axis=1).all()
    assert 2 ** np.bitwise_count(masks).mean() >= n_fingerprints


@pytest.mark.parametrize("tile_rows", [2, 512])
def test_components_match_brute_force_for_clusters_chains_and_singletons(
    spark, configure, tile_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(5)
    center = rng.getrandbits(64)
    cluster = {
        center ^ sum(1 << bit for bit in rng.sample(range(24), 6)) for _ in range(250)
    }
    chain = {(1 << length) - 1 for length in range(0, 65, 4)}
    fingerprints = sorted(cluster | chain, key=lambda value: value ^ 1 << 63)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    expected = [
        (fingerprint, signed[root])
        for fingerprint, root in zip(
            signed, reference_connected_components(fingerprints, 4)
        )
    ]
    assert_rows(
        find_hamming_components(make_df("fingerprint long", zip(signed)), 4, tile_rows),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(odd_docs, no_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"), zip([None, 900, 903, 904, 905, 906, 907])
    )
    assert drop_near_duplicates(no_docs).collect() == []


def test_small_edit_is_near_duplicate_but_shared_passage_is_not(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    text = prose(1, 3000)
    docs_df = make_documents(
        text, f"{text} and more", prose(2, 300) + text[:400], text.replace(" ", "\n")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (2,)]
    # Expect two shuffles: one for the texts and one for the keys of the retained rows.
    assert (
        get_physical_plan(deduplicated_df).count("Exchange hashpartitioning(identity")
        == 2
    )
