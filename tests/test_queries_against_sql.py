"""Check each query that can be expressed in SQL against its DuckDB reference statement."""

import pytest

from fundlake.queries import (
    analytics_sql,
    cleaning_sql,
    reports_sql,
    streams_sql,
    warehouse_sql,
)
from fundlake.queries.catalog import get_all_queries
from fundlake.schemas import DIM_FUND, FACT
from fundlake.settings import HOT_KEY_ROWS, SLICE_ROWS, TILE_ROWS
from tests.compare import assert_matches_sql, run_duckdb
from tests.odd_snapshot import write_edge_case_snapshot

QUERIES = get_all_queries()
STATEMENTS = {
    name: sql
    for module in (cleaning_sql, warehouse_sql, reports_sql, analytics_sql, streams_sql)
    for name, sql in vars(module).items()
}
QUERIES_WITH_FULL_SQL = [name for name in QUERIES if name.upper() in STATEMENTS]
QUERIES_WITH_GENERATED_IDS = [
    name for name in QUERIES if f"{name.upper()}_WITHOUT_IDS" in STATEMENTS
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["usual", "odd"])
def tables(request, configure):
    """Return the standard snapshot, or the edge-case one with groups split and auto-broadcast off."""
    if request.param == "usual":
        return request.getfixturevalue("data_dir")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for setting, value in ((HOT_KEY_ROWS, 30), (SLICE_ROWS, 256), (TILE_ROWS, 3)):
        configure(setting.name, value)
    return request.getfixturevalue("odd_dir")


@pytest.mark.parametrize("name", QUERIES_WITH_FULL_SQL)
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(QUERIES[name](spark, tables), tables, STATEMENTS[name.upper()])


@pytest.mark.parametrize("name", QUERIES_WITH_GENERATED_IDS)
def test_load_matches_reference_sql_and_assigns_new_surrogate_keys(spark, tables, name):
    result_df = QUERIES[name](spark, tables)
    spec = next(
        spec for spec in (DIM_FUND, FACT) if spec.primary_key == result_df.columns[0]
    )
    key = spec.primary_key
    assert_matches_sql(
        result_df.drop(key), tables, STATEMENTS[f"{name.upper()}_WITHOUT_IDS"]
    )

    existing_cnpj_by_id = dict(
        run_duckdb(tables, f"SELECT {key}, cnpj_fundo FROM {spec.name}").fetchall()
    )
    max_existing_id = max(existing_cnpj_by_id, default=0)
    rows = result_df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    for row in rows:
        if row.asDict().get("action", "inserted") in ("inserted", "opened"):
            assert row[key] > max_existing_id
        else:
            assert existing_cnpj_by_id[row[key]] == row.cnpj_fundo
