"""Test that hash groups stay balanced and preserve all rows when duplicates skew the input."""

from collections import Counter

import pyarrow.compute as pc
import pytest

from fundlake.llm.dealing import assign_hash_groups, expand_sorted_group
from tests.builders import make_df

TEXTS_SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("hot_row", [(7, "again"), (None, "again"), (None, None)])
def test_skewed_rows_are_balanced_across_groups(spark, hot_row):
    rows = (
        [(doc_id, f"text {doc_id}") for doc_id in range(2_000)]
        + [hot_row] * 1_003
        + [(5, "text 5")]
    )
    assigned = assign_hash_groups(make_df(TEXTS_SCHEMA, rows), "pool", 10).toArrow()
    pools = [
        expand_sorted_group(assigned.filter(pc.field("pool") == pool_id), "place")
        for pool_id in range(10)
    ]
    assert max(map(len, pools)) < 1.2 * len(rows) / 10
    row_counts = Counter(
        (row["doc_id"], row["text"]) for pool in pools for row in pool.to_pylist()
    )
    assert row_counts == Counter(rows)


def test_duplicate_row_does_not_change_other_assignments(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(50)]
    baseline_df, with_duplicate_df = (
        assign_hash_groups(make_df(TEXTS_SCHEMA, input_rows), "pool", 4)
        for input_rows in (rows, rows + rows[:1])
    )
    assert set(baseline_df.collect()) < set(with_duplicate_df.collect())
