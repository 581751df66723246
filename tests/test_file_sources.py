"""Tests for archive and delimited file sources. The corrupt and malformed files are synthetic."""

import io
import os
import random
import zipfile
from contextlib import suppress

import pytest
from pyspark.errors import PySparkException

from fundlake.audits.deliveries import file_layouts
from fundlake.operators.columns import MissingColumnsError
from fundlake.plans.cleaning import DAILY_LAYOUT
from fundlake.plans.ingest import ingest, read_zipped_daily
from fundlake.settings import SLICE_BYTES
from fundlake.sources import archives, delimited
from fundlake.sources.delimited import DelimitedFiles
from tests import plain_python as plain
from tests.builders import write_files, make_text_file, make_zip
from tests.compare import assert_rows, collect_sorted_rows

LAYOUT = {"key": ("KEY", "OLD_KEY"), "text": ("TEXT",)}


def read_folder_contents(folder):
    paths = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_ingest_writes_only_latest_valid_deliveries(spark, tmp_path):
    valid_zip = make_zip(("good.csv", b"good"), ("bad.csv", b"payload"))
    landed_files = {
        "old.zip": make_zip(
            ("a.csv", b"old"), ("../escape.csv", b"x"), ("folder/", b"")
        ),
        "new.zip": make_zip(
            ("a.csv", b"first entry"), ("a.csv", b"new"), ("empty.csv", b"")
        ),
        "cut.zip": valid_zip[:-30],
        "flipped.zip": valid_zip.replace(b"payload", b"paYload"),
        "nothing.zip": make_zip(),
        "loose 1%.ZIP": valid_zip,
    }
    landing_dir = write_files(tmp_path / "landing", landed_files)
    raw_dir = tmp_path / "raw"
    os.utime(tmp_path / "landing" / "old.zip", (1, 1))

    assert collect_sorted_rows(
        ingest(spark, landing_dir, str(raw_dir)), "source_name", "raw_name", "status"
    ) == [
        ("cut.zip", "", "failed"),
        ("flipped.zip", "", "failed"),
        ("loose 1%.ZIP", "loose 1%.ZIP", "written"),
        ("new.zip", "a.csv", "written"),
        ("new.zip", "empty.csv", "written"),
        ("old.zip", "a.csv", "superseded"),
        ("old.zip", "escape.csv", "written"),
    ]
    expected = {
        "a.csv": b"new",
        "empty.csv": b"",
        "escape.csv": b"x",
        "loose 1%.ZIP": valid_zip,
    }
    assert read_folder_contents(raw_dir) == expected
    assert sorted(os.listdir(tmp_path)) == ["landing", "raw"]

    original_mtime = (raw_dir / "a.csv").stat().st_mtime_ns
    (raw_dir / "escape.csv").write_bytes(b"y")
    ingest(spark, landing_dir, str(raw_dir))
    assert read_folder_contents(raw_dir) == expected
    assert (raw_dir / "a.csv").stat().st_mtime_ns == original_mtime


@pytest.mark.parametrize("method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2])
def test_corrupt_archive_detection_matches_in_memory_read(spark, tmp_path, method):
    def is_readable(content):
        with suppress(Exception):
            archive = zipfile.ZipFile(io.BytesIO(content))
            return all(archive.read(entry) is not None for entry in archive.infolist())

    valid_zip = make_zip(("a.csv", b"some;text\n" * 20), method=method)
    landed_files = {}
    for offset, byte in enumerate(valid_zip):
        landed_files[f"cut-{offset}.zip"] = valid_zip[:offset]
        landed_files[f"flipped-{offset}.zip"] = (
            valid_zip[:offset] + bytes([byte ^ 0xFF]) + valid_zip[offset + 1 :]
        )
    landing_dir = write_files(tmp_path, landed_files)
    _, corrupt_df = archives.scan_landed_files(
        archives.list_landed_files(spark, landing_dir), landing_dir
    )
    assert_rows(
        corrupt_df,
        [(name,) for name, content in landed_files.items() if not is_readable(content)],
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, multiline):
    contents = {
        "a.csv": b"\xef\xbb\xbf"
        + make_text_file(" key ;Text;OTHER", "1; AÇÃO ;x", "", "2", end="\r\n"),
        "b [1]+%.csv": make_text_file(
            "", '"TEXT";OLD_KEY', '"a;""b""";3', '"NA";4', '5" pipe;5', ""
        ),
        "c.csv": make_text_file("OLD_KEY;KEY", "6;"),
        "header only.csv": make_text_file("KEY"),
        "other.txt": make_text_file("KEY", "7"),
    }
    source = DelimitedFiles(spark, write_files(tmp_path, contents), "*.csv", multiline)
    assert_rows(
        source.read(LAYOUT, required=["key"], fill="?").select("key", "text"),
        [
            ("1", " AÇÃO "),
            ("2", "?"),
            ("3", 'a;"b"'),
            ("4", "?"),
            ("5", '5" pipe'),
            ("?", None),
        ],
    )
    assert collect_sorted_rows(source.only(["b [1]+%.csv"]).read(LAYOUT), "key") == [
        ("3",),
        ("4",),
        ("5",),
    ]


def test_missing_column_error_includes_file_name_and_header(spark, tmp_path):
    source = DelimitedFiles(
        spark, write_files(tmp_path, {"a.csv": b"x;text\n1;2"}), "*.csv"
    )
    with pytest.raises(
        MissingColumnsError, match=r"a.csv lacks \['KEY'\].*\['X', 'TEXT'\]"
    ):
        source.read(LAYOUT, required=["key"])


def test_extra_fields_raise_even_when_all_columns_are_pruned(spark, tmp_path):
    source = DelimitedFiles(
        spark, write_files(tmp_path, {"a.csv": b"KEY\n1\n2;"}), "*.csv"
    )
    with pytest.raises(PySparkException, match="more fields than its header: a.csv"):
        source.read(LAYOUT).count()


def test_record_positions_increase_across_file_splits(spark, configure, tmp_path):
    configure(SLICE_BYTES.name, 37)
    keys = list(map(str, range(400)))
    folder = write_files(
        tmp_path, dict.fromkeys(["a.csv", "b.csv"], make_text_file("KEY", *keys))
    )
    records = collect_sorted_rows(DelimitedFiles(spark, folder, "*.csv").read(LAYOUT))
    assert [key for _, _, key, _ in records] == keys + keys


@pytest.mark.parametrize("slice_bytes", [64, 1 << 20])
def test_quoted_newlines_are_preserved_across_file_splits(
    spark, configure, tmp_path, slice_bytes
):
    configure(SLICE_BYTES.name, slice_bytes)
    rng = random.Random(7)
    fields = [
        "",
        '5"',
        '"\n"',
        '"\n\n;"',
        '""',
        '"""\r\n"""',
        '"a\nb\nc"',
        '";"',
        'a""b',
        '"a"b""',
    ]
    lines = [";".join(rng.choices(fields, k=3)) for _ in range(200)]
    content = make_text_file("A;B;C", *lines)
    source = DelimitedFiles(
        spark, write_files(tmp_path, {"a.csv": content}), "*", multiline=True
    )
    # Spark's parser keeps a field verbatim if text follows its closing quote.
    spark_overrides = {'ab""': '"a"b""'}
    records = (
        [spark_overrides.get(field, field) for field in row]
        for row in plain.split(content)[1]
    )
    expected = list(enumerate(records, 1))
    assert collect_sorted_rows(source.records(), "position", "fields") == expected


def test_uncompressed_and_zipped_files_yield_same_records(spark, tmp_path):
    name = "inf_diario_fi_1.csv"
    lines = ["1;2024-01-01;1\r5", "", "   ", '"2";;"a;b"', ""]
    content = make_text_file("CNPJ_FUNDO;DT_COMPTC;VL_QUOTA", *lines, end="\r\n")
    folder = write_files(tmp_path, {name: content, "a.zip": make_zip((name, content))})
    uncompressed_df = DelimitedFiles(spark, folder, "*.csv").read(DAILY_LAYOUT)
    for records_df in (uncompressed_df, read_zipped_daily(spark, folder)[0]):
        actual = collect_sorted_rows(records_df, "cnpj_fundo", "vl_quota")
        assert actual == [("   ", None), ("1", "1\r5"), ("2", "a;b")]


def test_layout_audit_includes_hidden_files_and_flags_unclosed_quotes(spark, tmp_path):
    daily_csv = make_text_file("CNPJ_FUNDO;DT_COMPTC", "1;2024-01-01", " ")
    unclosed_quote_csv = make_text_file("CNPJ_FUNDO;DENOM_SOCIAL", "1;a", '2;"b', "3;c")
    folder = write_files(
        tmp_path,
        {"_x.csv": daily_csv, ".y.csv": daily_csv, "cad_fi.csv": unclosed_quote_csv},
    )
    assert collect_sorted_rows(
        file_layouts(spark, folder), "file_name", "n_records", "n_short", "problem"
    ) == [
        (".y.csv", 2, 1, "none"),
        ("_x.csv", 2, 1, "none"),
        ("cad_fi.csv", 2, 0, "surplus_fields"),
    ]


def test_large_archive_members_preserve_record_numbers(
    spark, configure, monkeypatch, tmp_path
):
    configure(SLICE_BYTES.name, 10)
    monkeypatch.setattr(delimited, "BLOCK_BYTES", 7)
    member = make_text_file(
        "CNPJ_FUNDO_CLASSE", *(f"{record_no}\r\n" for record_no in range(1, 50))
    )
    landed_files = {
        "a.zip": make_zip(("inf_diario_fi_1.csv", member)),
        "b.zip": b"not an archive",
    }
    records_df, corrupt_df = read_zipped_daily(
        spark, write_files(tmp_path, landed_files)
    )
    assert collect_sorted_rows(records_df, "record_no", "cnpj_fundo") == [
        (n, str(n)) for n in range(1, 50)
    ]
    assert_rows(corrupt_df, [("b.zip",)])


def test_failed_extraction_leaves_no_partial_files(spark, tmp_path):
    valid_zip = make_zip(("a.csv", b"sound bytes"))
    landing_dir = write_files(tmp_path / "landing", {"a.zip": valid_zip})
    members_df, _ = archives.scan_landed_files(
        archives.list_landed_files(spark, landing_dir), landing_dir
    )
    # Inject synthetic corruption after the scan, so it is only detected while writing the member.
    write_files(tmp_path / "landing", {"a.zip": valid_zip.replace(b"sound", b"wrong")})
    with pytest.raises(PySparkException, match="CRC"):
        archives.extract(members_df, str(tmp_path / "raw"))
    assert list((tmp_path / "raw").iterdir()) == []
