"""Tests that queries without Python UDFs match their DuckDB reference SQL."""

import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from fundlake.llm import queries, queries_sql
from tests.builders import make_arrow_table
from tests.compare import assert_rows
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_ROWS, get_physical_plan, prose

REPETITIVE_TEXTS = [
    "a a a",
    "a a a a",
    "a b c a b c",
    "a b c x a b c d a b c d",
    "x\n \n \nx\nx \nx\r\nx",
]
# These URLs are synthetic.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://a.net",
        "http://a.net?/",
        "http://ÄB.NET/x#y",
    ),
    *(
        "https://WWW.Example.NET/en/1?x",
        "https://example.net/EN/",
        "https://badexample.net/en/",
    ),
    *("http://example.com/de", "http://example.com/de/", "http://org/fr/a://b.net/"),
    *(
        "http://a.net:80/",
        "http://a.net./",
        "http://" + "a." * 3000 + "net" + "/b" * 3000,
    ),
]


@pytest.fixture(params=["usual", "odd"])
def tables(request, tmp_path):
    if request.param == "usual":
        return request.getfixturevalue("data_dir")
    texts = [
        *REPETITIVE_TEXTS,
        prose(1, 49),
        prose(1, 50),
        f"{prose(2, 25)} " * 2 + prose(3, 50),
    ]
    docs = [*EDGE_CASE_ROWS[:9], *((i, text, "en") for i, text in enumerate(texts))]
    pq.write_table(
        make_arrow_table(DOCS_SCHEMA, docs)[0], tmp_path / "documents.parquet"
    )
    pages, _ = make_arrow_table("page_id long, url string", enumerate(EDGE_CASE_URLS))
    pq.write_table(pages, tmp_path / "pages.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, queries_sql.TEXT_MEASURES),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
    ],
    ids=["quality", "urls"],
)
def test_query_matches_reference_sql(spark, tables, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(str(Path(tables, f"{name}.parquet"))).create_view(name)
    expected = connection.sql(statement)
    result_df = query(spark, tables)
    assert result_df.columns[: len(expected.columns)] == expected.columns
    assert_rows(result_df.select(expected.columns), expected.fetchall())
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
