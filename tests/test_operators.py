"""Tests for the generic DataFrame operators."""

import random
from decimal import Decimal
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake.operators import columns, joins, ordering
from fundlake.operators.components import connected_components
from fundlake.operators.constraints import check_constraints, conform_types, fits_types
from fundlake.operators.dedup import keep_first, keep_last
from fundlake.operators.quality import validate
from fundlake.operators.tiles import compare_in_tiles
from fundlake.schemas import DIM_FUND, FACT
from fundlake.settings import TILE_ROWS
from tests.builders import (
    A,
    B,
    make_value_df,
    day,
    fund,
    lake_daily,
    make_report,
    make_df,
    make_fund_versions,
)
from tests.compare import assert_rows, collect_sorted_rows


def test_column_operators_normalize_schema_drift(spark):
    normalized_df = (
        make_df("a string, b string, c string", [("1", "2", None)])
        .toDF("\N{BYTE ORDER MARK} Second ", "FIRST", "note")
        .transform(columns.normalize_headers)
        .transform(columns.resolve_alias, "key", ["first", "second"])
        .transform(columns.default_columns, {"note": F.lit("x"), "state": F.lit("ND")})
        .transform(columns.select_present, ["key", "absent", "note", "state"])
    )
    assert normalized_df.first().asDict() == {"key": "2", "note": None, "state": "ND"}


def test_require_columns_error_lists_missing_and_available_columns(spark):
    with pytest.raises(KeyError, match=r"lacks \['key'\]; it has \['value'\]"):
        columns.require_columns(make_value_df("int", []), ["value", "key"])


@pytest.mark.parametrize(("kind", "value"), [("int", 5), ("string", "five")])
def test_deduplication_keeps_entire_row_including_nulls(spark, kind, value):
    df = make_df(
        f"key int, at int, value {kind}",
        [(1, 2, value), (1, 1, None), (None, 3, value)],
    )
    first_df = keep_first(df, ["key"], ["at"], count_as="n")
    assert_rows(first_df, [(1, 1, None, 2), (None, 3, value, 1)])
    assert_rows(keep_last(df, ["key"], ["at"]), [(1, 2, value), (None, 3, value)])


@pytest.mark.parametrize(
    ("keys", "unique", "expected"),
    [
        ([], True, (0, 0, "empty")),
        (["a", None, None], True, (2, 1, "null_keys")),
        (["a", "a", "a", "b"], True, (0, 2, "duplicate_keys")),
        (["a", "a", "a", "b"], False, (0, None, "ok")),
    ],
)
def test_validate_reports_first_failed_check(spark, keys, unique, expected):
    result = validate(make_value_df("string", keys), "value", unique).first()
    assert (result.null_keys, result.duplicate_keys, result.reason) == expected
    assert result.passed == (result.reason == "ok")


def test_numbers_are_rounded_before_overflow_check(spark):
    df = lake_daily(
        make_report(A, 1, "1.0000005", "-0.005", nr_cotst="2147483647.4"),
        make_report(A, 2, nr_cotst="2147483647.5"),
        make_report(A, 3, "999999999999.9999995"),
    )
    valid_df = conform_types(df.where(fits_types(df, FACT.schema)), FACT.schema)
    assert collect_sorted_rows(
        valid_df, "vl_quota", "capt_liquida_dia", "nr_cotst"
    ) == [(Decimal("1.000001"), Decimal("-0.01"), 2**31 - 1)]


def test_counts_violations_per_constraint(spark):
    incoming_df = make_fund_versions(
        fund(A, "é" * 255, sg_uf="ABC"), fund(B, None), fund(B, fund_sk=2)
    )
    checks_df = check_constraints(
        incoming_df, DIM_FUND, stored=make_fund_versions(fund(A))
    )
    assert_rows(
        checks_df.where("n_violations > 0"),
        [
            ("length", "sg_uf", 3, 1, A),
            ("not_null", "denom_social", 3, 1, B),
            ("unique", "fund_sk", 3, 2, A),
        ],
    )


def test_sorts_decimals_beyond_double_precision(spark):
    large_negatives = [Decimal(-(10**19)) + Decimal(cents) / 100 for cents in range(5)]
    expected = [*large_negatives, Decimal("-0.01"), 0, 1, None]
    sorted_df = ordering.sort_nulls_last(
        make_value_df("decimal(28,2)", expected[::-1]), "value"
    )
    assert [row.value for row in sorted_df.collect()] == expected


@pytest.mark.parametrize("n_tasks", [3, 8])
def test_surrogate_keys_are_contiguous_and_independent_of_partitioning(
    spark, configure, n_tasks
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", n_tasks)
    df = spark.range(500).repartition(n_tasks + 2).selectExpr("id DIV 10 AS tied", "id")
    keyed_df = ordering.add_surrogate_keys(df, "key", ["tied"], after=70)
    assert collect_sorted_rows(keyed_df, "id", "key") == [
        (i, 71 + i) for i in range(500)
    ]


def test_descending_rank_counts_greater_values_in_group(spark):
    rng = random.Random(3)
    values = [0.0, 1.0, 1.0001, -1.0, 1e15, *(rng.gauss(0, 100) for _ in range(30))]
    rows = [(rng.choice("aab"), rng.choice(values)) for _ in range(200)]
    ranked_df = ordering.rank_descending(
        make_df("g string, v double", rows), ["g"], "v", "place"
    )
    assert_rows(
        ranked_df,
        [(g, v, 1 + sum(g2 == g and v2 > v for g2, v2 in rows)) for g, v in rows],
    )


def test_as_of_join_finds_effective_version_for_keys_with_few_or_many_versions(spark):
    rng = random.Random(4)
    keys = ["crowded"] * (2 * joins.MAX_LISTED_VERSIONS) + ["plain"] * 6
    starts = [rng.randrange(60) for _ in keys]
    versions = [
        (
            key,
            day(start),
            None if start > 55 else day(start + rng.randrange(-2, 6)),
            version_id,
        )
        for version_id, (key, start) in enumerate(zip(keys, starts))
    ]
    lookups = list(
        product(["crowded", "plain", "plain", "unknown"], map(day, range(-2, 70)))
    )

    def get_effective_version(key, as_of_date):
        candidates = [
            (start, version_id)
            for version_key, start, end, version_id in versions
            if version_key == key
            and start <= as_of_date
            and (end is None or as_of_date < end)
        ]
        return max(candidates, default=(None, None))[1]

    versions_df = make_df(
        "key string, valid_from date, valid_to date, id int", versions
    )
    lookups_df = make_df("key string, day date", lookups)
    joined_df = joins.join_version_as_of(lookups_df, versions_df, "key", "day", "id")
    assert_rows(joined_df, [(*row, get_effective_version(*row)) for row in lookups])


def test_connected_components_label_chains_and_stars_with_smallest_node(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, node) for node in range(200, 220)),
        (400, 400),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in [*range(201, 220), 300]
    ]
    assert_rows(connected_components(make_df("a int, b int", edges)), expected)


def test_tiled_comparison_yields_each_pair_in_group_once(spark, configure):
    def generate_pairs(tile, split):
        ids = tile["id"].to_pylist()
        pairs = list(
            product(ids[:split], ids[split:]) if split else combinations(ids, 2)
        )
        arrays = [
            pa.array([select(pair) for pair in pairs], pa.int64())
            for select in (min, max)
        ]
        return pa.table(arrays, names=["a", "b"])

    configure(TILE_ROWS.name, 3)
    df = spark.range(20).withColumn(
        "group", F.least(F.floor(F.col("id") / 17), F.lit(1))
    )
    pairs_df = compare_in_tiles(df, ["group"], "id", generate_pairs, "a long, b long")
    assert_rows(
        pairs_df, [*combinations(range(17), 2), *combinations(range(17, 20), 2)]
    )
