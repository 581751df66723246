"""Test benchmark leak detection against a brute-force window search, using synthetic items."""

import random
import re
from collections import Counter

import pytest
import xxhash

from fundlake.llm import queries
from fundlake.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, get_physical_plan, prose

ITEMS_SCHEMA = "item_id long, text string"


def make_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]


def reference_simhash(shingles):
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))


def find_best_window(text, item, items):
    """Scan all windows and return the best (start, word count, distance, similarity), or None."""
    item_shingles = make_shingles(item)
    doc_shingles = make_shingles(text)
    item_frequency = Counter(
        shingle for other in items for shingle in set(make_shingles(other))
    )
    weights = {
        shingle: min(map(item_frequency.get, item_shingles)) / item_frequency[shingle]
        for shingle in item_shingles
    }
    item_fingerprint = reference_simhash(item_shingles)
    matches = []
    for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
        window = doc_shingles[start : start + len(item_shingles)]
        if (
            distance := (reference_simhash(window) ^ item_fingerprint).bit_count()
        ) <= MatchConfig().max_distance:
            multisets = Counter(item_shingles) & Counter(window), Counter(
                item_shingles
            ) | Counter(window)
            intersection, union = (
                sum(weights.get(shingle, 1) for shingle in multiset.elements())
                for multiset in multisets
            )
            matches.append(
                (start, len(window) + 4, distance, round(intersection / union, 12))
            )
    return max(
        (row for row in matches if row[3] >= 0.8), key=lambda row: row[3], default=None
    )


def explode_leaks(leaks_df):
    return leaks_df.selectExpr("doc_id", "inline(leaks)")


@pytest.mark.parametrize("index_size", [1_100, 4_000_000])
def test_indexed_search_matches_brute_force(spark, index_size):
    rng = random.Random(1)
    boilerplate = "which of the following is the best answer to this question"
    items = [prose("a", 15), prose("b", 70)]
    items += [f"{boilerplate} {prose('c', 9)}", f"{boilerplate} {prose('d', 30)}"]
    texts = [
        prose("clean", 40),
        f"{boilerplate} {prose('e', 9)}",
        items[1].rsplit(" ", 6)[0],
    ]
    for i in range(24):
        words = rng.choice(items).split()
        for _ in range(i % 4):
            words[rng.choice([0, 1, -1, -2, len(words) // 2])] = "changed"
        texts.append(f"{prose(i, i)} {' '.join(words)} {prose(-i, 10)}")

    expected = [
        (doc_id, item_id, *window)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (window := find_best_window(text, item, items))
    ]
    assert 10 < len(expected) < 25 and any(row[-1] < 0.9 for row in expected)
    benchmark_df = make_df(ITEMS_SCHEMA, enumerate(items))
    config = MatchConfig(index_size=index_size)
    assert_rows(
        explode_leaks(
            find_leaks(make_documents(*texts).coalesce(2), benchmark_df, config)
        ),
        expected,
    )


def test_handles_edge_case_documents_and_items(odd_docs, no_docs):
    suffix = ",\n".join(EDGE_CASE_ROWS[5][1].upper().split()[-20:])
    items = [(1, suffix), (1, suffix), (2, None), (3, "?!"), (4, "one!"), (5, "the")]
    benchmark_df = make_df(ITEMS_SCHEMA, [*items, (None, prose("twin", 30))]).coalesce(
        1
    )
    results = find_leaks(odd_docs, benchmark_df).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    flagged = [
        (row.doc_id, *leak[:3])
        for row in results
        if row.contaminated
        for leak in row.leaks
    ]
    duplicate_leaks = [(doc_id, None, 0, 30) for doc_id in (907, 908, 908)]
    assert flagged == [(903, 4, 0, 1), (905, 1, 199_980, 20), *duplicate_leaks]

    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    assert_rows(clean_df.select("doc_id"), zip([900, 901, 902, 904, 906, None, None]))
    assert find_leaks(no_docs, benchmark_df).collect() == []
    assert drop_contaminated(odd_docs, make_df(ITEMS_SCHEMA, [])).count() == len(
        EDGE_CASE_ROWS
    )


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [prose(seed, 15 + seed % 45) for seed in range(900)]
    leaks_df = find_leaks(
        make_documents("\n".join(items)),
        make_df(ITEMS_SCHEMA, enumerate(items)).coalesce(1),
    )
    assert [leak.item_id for leak in leaks_df.first().leaks] == list(range(900))


def test_flags_contaminated_snapshot_documents_without_shuffle(spark, data_dir):
    items = [
        row.text for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    docs = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    leaks_df = queries.benchmark_leaks(spark, data_dir)
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert any(is_contaminated for _, is_contaminated in expected)
    assert collect_sorted_rows(leaks_df, "doc_id", "contaminated") == expected


@pytest.mark.parametrize("radius", [9, 14, 16, MatchConfig().max_distance])
def test_borderline_matches_are_found_exactly_within_hamming_radius(spark, radius):
    # Changing one word in fifty leaves 41 of 51 shingles shared, a Jaccard similarity of 0.804.
    items = [" ".join(f"w{seed}x{i}" for i in range(50)) for seed in range(1_000)]
    edited_texts = [item.replace("x25 ", "changed ") for item in items]
    fingerprint_pairs = (
        [reference_simhash(make_shingles(text)) for text in pair]
        for pair in zip(items, edited_texts)
    )
    expected_ids = [
        i
        for i, (left, right) in enumerate(fingerprint_pairs)
        if (left ^ right).bit_count() <= radius
    ]
    benchmark_df = make_df(ITEMS_SCHEMA, enumerate(items)).coalesce(1)
    config = MatchConfig(max_distance=radius)
    leaks_df = explode_leaks(
        find_leaks(make_documents(*edited_texts).coalesce(2), benchmark_df, config)
    )
    assert_rows(leaks_df.select("doc_id", "item_id"), zip(expected_ids, expected_ids))
    assert radius < MatchConfig().max_distance or len(expected_ids) > 0.995 * len(items)


def test_detects_very_long_item(spark):
    text = EDGE_CASE_ROWS[5][1]
    leaks_df = explode_leaks(
        find_leaks(make_documents(text), make_df(ITEMS_SCHEMA, [(3, text)]))
    )
    assert_rows(leaks_df, [(0, 3, 0, 200_000, 0, 1.0)])
