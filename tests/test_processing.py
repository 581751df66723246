"""Tests for processing raw files into the lake. Invalid records and tables are synthetic."""

import os
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from fundlake.plans import processing
from fundlake.plans.cleaning import clean_daily
from fundlake.plans.date_formats import DEFAULT_DATE_FORMATS
from fundlake.plans.incremental import IncrementalFileTable, process_changed_files
from fundlake.plans.ingest import ingest, ingest_new
from fundlake.plans.lake import Lake, publish
from fundlake.plans.repairs import repair_daily
from fundlake.schemas import NOT_INFORMED
from fundlake.settings import SLICE_BYTES
from fundlake.sources.table import Table
from tests.builders import (
    A,
    B,
    day,
    write_files,
    fund,
    raw_daily,
    registry,
    stop,
    make_text_file,
    make_zip,
)
from tests.compare import assert_rows, collect_sorted_rows


def make_daily_file(*quotes):
    records = (f"{A};{day(day_num)};{quote}" for day_num, quote in enumerate(quotes, 1))
    return make_text_file("CNPJ_FUNDO;DT_COMPTC;VL_QUOTA", *records)


def test_registry_cleaning_rules_depend_on_file_schema(spark, tmp_path):
    contents = {
        "cad_fi_1.csv": make_text_file(
            "CNPJ_FUNDO;DENOM_SOCIAL;CLASSE;TP_FUNDO",
            "11.111.111/0001-11;FIRST;ND;FIDC",
            f"{A};LATER;Ações;FI",
            "191;NA;;",
            "0;ZERO KEY;Ações;FI",
        ),
        "cad_fi_2.csv": make_text_file(
            "CNPJ_FUNDO;CLASSE;SG_UF", f"{A};Ações;SP", f"{B};ND;"
        ),
    }
    path = str(tmp_path / "registry")
    result = processing.process_registry(
        spark, write_files(tmp_path / "raw", contents), path
    )
    assert result == ("registry", 2, 6, 3, 3, "written")
    assert collect_sorted_rows(
        spark.read.parquet(path), "cnpj_fundo", "denom_social", "classe", "sg_uf"
    ) == [
        ("00000000000191", NOT_INFORMED, NOT_INFORMED, "ND"),
        (A, "FIRST", "FIDC", "ND"),
        (B, None, "ND", NOT_INFORMED),
    ]


def test_missing_invalid_or_malformed_input_preserves_existing_table(spark, tmp_path):
    def process(content):
        raw_dir = write_files(tmp_path / "raw", {"inf_diario_fi_1.csv": content})
        return collect_sorted_rows(
            processing.process_raw(spark, raw_dir, str(tmp_path)), "dataset", "status"
        )

    assert process(make_daily_file("1,5")) == [
        ("daily", "written"),
        ("registry", "missing"),
    ]
    assert process(make_daily_file()) == [("daily", "invalid"), ("registry", "missing")]
    with pytest.raises(PySparkException, match="more fields"):
        process(make_daily_file("1;surplus"))
    with pytest.raises(KeyError, match="DT_COMPTC"):
        process(make_text_file("CNPJ_FUNDO", A))
    daily_df = spark.read.parquet(Lake.at(str(tmp_path)).daily)
    assert collect_sorted_rows(daily_df, "vl_quota", "vl_total") == [
        (Decimal("1.5"), 0)
    ]


@pytest.mark.parametrize("slice_bytes", [2_000, 1 << 20])
def test_unclosed_quote_reports_filename_and_preserves_existing_table(
    spark, configure, tmp_path, slice_bytes
):
    configure(SLICE_BYTES.name, slice_bytes)
    path = str(tmp_path / "registry")
    registry(fund(A)).write.parquet(path)
    records = ["1;a", '2;"b;x', *(f"{key};c" for key in range(3, 1000))]
    content = make_text_file("CNPJ_FUNDO;DENOM_SOCIAL", *records)
    raw_dir = write_files(tmp_path / "raw", {"cad_fi.csv": content})
    with pytest.raises(PySparkException, match="unclosed quote.*cad_fi.csv 2"):
        processing.process_registry(spark, raw_dir, path)
    assert collect_sorted_rows(spark.read.parquet(path), "cnpj_fundo") == [(A,)]


def test_detects_date_format_per_file_when_enabled(spark, tmp_path):
    dates = {
        1: ["2024-01-02", "03/01/2024"],
        2: ["1/2/2024", "01/02/2024", "2024-02-02"],
        3: ["x"],
    }
    contents = {
        f"inf_diario_fi_{n}.csv": make_text_file(
            "CNPJ_FUNDO;DT_COMPTC", *(f"{A};{d}" for d in file_dates)
        )
        for n, file_dates in dates.items()
    }
    raw_dir = write_files(tmp_path / "raw", contents)
    path = str(tmp_path / "daily")
    for formats, expected in (
        ((), [day(2), day(33)]),
        (DEFAULT_DATE_FORMATS, [day(2), day(32)]),
    ):
        assert processing.process_daily(spark, raw_dir, path, formats).rows_read == 6
        assert collect_sorted_rows(spark.read.parquet(path), "dt_comptc") == list(
            zip(expected)
        )


@pytest.fixture
def daily(spark, tmp_path):
    return IncrementalFileTable(spark, str(tmp_path / "daily"))


@pytest.fixture
def update(spark, daily, tmp_path):
    """``update({file_num: content})`` ingests and processes daily files and returns the actions."""
    raw_dir = str(tmp_path / "raw")

    def run(contents):
        files = {
            f"inf_diario_fi_{file_num}.csv": content
            for file_num, content in contents.items()
        }
        ingested = ingest(spark, write_files(tmp_path / "landing", files), raw_dir)
        return [
            action
            for _, action in collect_sorted_rows(
                process_changed_files(ingested, raw_dir, daily)
            )
        ]

    return run


def test_processes_only_new_and_changed_files(daily, update):
    assert (
        update({1: make_daily_file(1), 2: make_daily_file(2, 2), 3: make_daily_file(3)})
        == ["new"] * 3
    )
    original_files = daily.rows.read().inputFiles()
    changes = {2: make_daily_file(20), 3: make_daily_file(), 4: make_daily_file(4)}
    assert update(changes) == ["kept", "replaced", "replaced", "new"]
    assert update({}) == ["kept"] * 4
    assert collect_sorted_rows(daily.read(), "vl_quota") == [(1,), (4,), (20,)]
    assert daily.rows.read([1]).inputFiles() == original_files
    assert collect_sorted_rows(daily.rows.read([2]), "vl_quota") == [(4,), (20,)]

    assert update({5: make_daily_file(5)}) == [*["kept"] * 4, "new"]
    assert collect_sorted_rows(daily.read(), "vl_quota") == [(1,), (4,), (5,), (20,)]


def test_interrupted_update_is_not_visible_and_completes_on_retry(
    daily, update, monkeypatch
):
    update({1: make_daily_file(1)})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily.ledger, "replace", stop)
        update({1: make_daily_file(10), 2: make_daily_file(2)})
    assert collect_sorted_rows(daily.read(), "vl_quota") == [(1,)]
    assert update({}) == ["replaced", "new"]
    assert collect_sorted_rows(daily.read(), "vl_quota") == [(2,), (10,)]


def test_downloads_are_reingested_only_when_mtime_changes(spark, tmp_path):
    manifest = Table(spark, str(tmp_path / "record"))
    landing_dir = tmp_path / "in"
    raw_dir = tmp_path / "raw"

    def write_landing_file(name, mtime, content):
        write_files(landing_dir, {name: content})
        os.utime(landing_dir / name, (mtime, mtime))

    def ingest_and_get_statuses():
        return dict(
            collect_sorted_rows(
                ingest_new(manifest, str(landing_dir), str(raw_dir)),
                "source_name",
                "status",
            )
        )

    write_landing_file("first.zip", 100, make_zip(("a.csv", b"1")))
    write_landing_file("second.zip", 200, make_zip(("a.csv", b"2")))
    write_landing_file("cut.zip", 300, b"PK")
    expected = {"first.zip": "superseded", "second.zip": "written", "cut.zip": "failed"}
    assert ingest_and_get_statuses() == expected
    write_landing_file("cut.zip", 300, make_zip(("a.csv", b"never opened")))
    assert ingest_and_get_statuses() == expected
    assert (raw_dir / "a.csv").read_bytes() == b"2"

    write_landing_file("second.zip", 400, make_zip(("b.csv", b"3")))
    assert ingest_and_get_statuses() == expected | {"first.zip": "written"}
    assert [(raw_dir / name).read_bytes() for name in ("a.csv", "b.csv")] == [
        b"1",
        b"3",
    ]


@pytest.mark.parametrize("only_new", [False, True])
def test_member_missing_from_updated_archive_is_retired(spark, tmp_path, only_new):
    manifest = Table(spark, str(tmp_path / "record"))
    raw_dir = write_files(tmp_path / "raw", {"foreign.csv": b"not ours"})
    for mtime, names in enumerate([("a.csv", "b.csv"), ("a.csv",)]):
        landing_dir = write_files(
            tmp_path / "in", {"x.zip": make_zip(*((name, b"1") for name in names))}
        )
        os.utime(tmp_path / "in" / "x.zip", (mtime, mtime))
        (
            ingest_new(manifest, landing_dir, raw_dir)
            if only_new
            else ingest(spark, landing_dir, raw_dir, None, manifest)
        )
    assert sorted(os.listdir(raw_dir)) == ["a.csv", "foreign.csv"]
    assert [path.name for path in tmp_path.glob("record/_retired/*/*")] == ["b.csv"]


def test_failed_publish_preserves_previously_published_rows(spark, tmp_path):
    source = tmp_path / "processed" / "a.parquet"
    processed_dir = str(tmp_path / "processed")
    spark.range(5_000, numPartitions=2).write.parquet(str(source))
    assert collect_sorted_rows(
        publish(spark, processed_dir, str(tmp_path), "lake"), "ok"
    ) == [(True,)]
    last_part = max(source.glob("part-*"))
    last_part.write_bytes(
        last_part.read_bytes()[:4] + bytes(500) + last_part.read_bytes()[504:]
    )
    assert collect_sorted_rows(
        publish(spark, processed_dir, str(tmp_path), "lake"), "ok"
    ) == [(False,)]
    assert spark.read.parquet(f"{tmp_path}/lake/a.parquet").distinct().count() == 5_000
    assert os.listdir(tmp_path / "lake") == ["a.parquet"]


def test_one_unreadable_table_does_not_stop_publishing(spark, tmp_path):
    processed_dir = write_files(
        tmp_path / "processed", {"bad.parquet": b"junk", "note.txt": b""}
    )
    funds_df = registry(fund(A), fund(A), fund(B))
    funds_df.write.parquet(f"{processed_dir}/good.parquet")
    for _ in range(2):
        assert_rows(
            publish(spark, processed_dir, str(tmp_path), prefix="/in/lake/"),
            [
                ("bad.parquet", f"{tmp_path}/in/lake/bad.parquet", False, None, None),
                ("good.parquet", f"{tmp_path}/in/lake/good.parquet", True, 3, 2),
            ],
        )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/in/lake/good.parquet"), funds_df.collect()
    )


def test_repairs_recover_values_rejected_by_strict_cleaning(spark):
    raw_df = raw_daily(
        (A, "01/01/2024", "1.234,56"),
        (A, "2024-01-02", "(R$ 15,20)"),
        (A, "2024-01-03", "1.234"),
        (A, "2024-01-04", "1.23,4"),
        (A, "30/02/2024", "1"),
    )
    quotes = map(Decimal, ["1234.56", "-15.2", "1.234", "0"])
    actual = collect_sorted_rows(
        clean_daily(repair_daily(raw_df)), "dt_comptc", "vl_quota"
    )
    assert actual == [(day(day_num), quote) for day_num, quote in enumerate(quotes, 1)]
