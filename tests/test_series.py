"""Check that window operators return the same rows with and without hot key slicing."""

import random
from itertools import groupby
from statistics import mean

import pytest
from pyspark.sql import functions as F

from fundlake.operators import series, skew
from fundlake.settings import HOT_KEY_ROWS, SLICE_ROWS
from tests.builders import day, make_df
from tests.compare import assert_rows


def _aggregate_non_null(aggregate, values):
    non_null_values = [value for value in values if value is not None]
    return aggregate(non_null_values) if non_null_values else None


# Case name -> (operator, reference function giving the result for the last of a key's values).
CASES = {
    "previous": (
        lambda df, partitioning: series.add_previous_value(
            df, partitioning, "value", "result"
        ),
        lambda values: [None, *values][-2],
    ),
    "average": (
        lambda df, partitioning: series.add_moving_average(
            df, partitioning, "value", "result", 4
        ),
        lambda values: _aggregate_non_null(mean, values[-4:]),
    ),
    "peak": (
        lambda df, partitioning: series.add_running_max(
            df, partitioning, "value", "result"
        ),
        lambda values: _aggregate_non_null(max, values),
    ),
    "sum": (
        lambda df, partitioning: partitioning.running(
            df, "result", F.col("value"), F.sum
        ),
        lambda values: _aggregate_non_null(sum, values),
    ),
}


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("sliced", ["none", "hot", "all"])
def test_window_operators_match_python_reference(
    spark, configure, monkeypatch, case, sliced
):
    rng = random.Random(2)
    days = [1, 2, 3, *[4] * 60, 5, *[9] * 20, 10]
    rows = [
        (
            rng.choice("hhhhab"),
            day(rng.choice(days)),
            row_id,
            rng.choice([None, row_id, -row_id]),
        )
        for row_id in range(-50, 400)
    ]
    if sliced != "none":
        configure(HOT_KEY_ROWS.name, 100)
        configure(SLICE_ROWS.name, 64)
    if sliced == "all":
        configure(HOT_KEY_ROWS.name, 1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)

    operator, compute_expected = CASES[case]
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        values = []
        for row in group:
            values.append(row[-1])
            expected.append((*row, compute_expected(values)))
    df = make_df("key string, day date, id long, value long", rows)
    hot_keys = skew.HotKeys.find(df, "key", "id")
    assert_rows(series.apply_over_series(df, hot_keys, "day", operator), expected)


def test_detects_thousands_of_hot_keys_without_false_positives(spark, configure):
    configure(HOT_KEY_ROWS.name, 2)
    df = spark.range(9_010).selectExpr("id", "if(id < 9000, id % 3000, id) AS key")
    hot_df, non_hot_df = skew.HotKeys.find(df, "key", "id").split(df)
    assert (hot_df.count(), non_hot_df.count()) == (9_000, 10)
