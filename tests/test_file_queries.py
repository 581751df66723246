"""Compare queries over downloaded files with a pure-Python reference run on the same bytes."""

from datetime import datetime
from fnmatch import fnmatchcase
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from fundlake.queries import files, reports_sql, streams
from fundlake.queries.snapshot import SCHEMAS
from fundlake.schemas import ATTRIBUTES, REPORTED_MEASURES
from tests import plain_python as plain
from tests.builders import make_arrow_table
from tests.compare import assert_matches_sql, assert_rows, run_duckdb

REGISTRY = "cad_fi*.csv"
DAILY = "inf_diario_fi_*.csv"


@pytest.fixture(scope="module")
def unpacked(data_dir):
    sql = "SELECT file_name, landed_at, file_bytes FROM landed_files"
    return plain.unpack(run_duckdb(data_dir, sql).fetchall())


@pytest.fixture(scope="module")
def deliveries(unpacked):
    return unpacked[0]


def test_ingest(spark, data_dir, unpacked):
    deliveries, corrupt_archives = unpacked
    latest_by_name = plain.get_latest_deliveries(deliveries)
    expected = [
        (
            delivery.source,
            delivery.name,
            len(delivery.content),
            sha256(delivery.content).hexdigest(),
        )
        + ("written" if latest_by_name[delivery.name] == delivery else "superseded",)
        for delivery in deliveries
    ]
    expected += [(name, "", None, None, "failed") for name in corrupt_archives]
    assert_rows(files.ingest_landed_files(spark, data_dir), expected)


def test_read_registry_csv(spark, data_dir, deliveries):
    expected = [
        (name, record_no, *map(record.get, ("cnpj_fundo", *ATTRIBUTES)))
        for name, delivery in plain.get_latest_deliveries(deliveries, REGISTRY).items()
        for record_no, record in enumerate(plain.records(delivery.content), 1)
    ]
    assert_rows(files.read_registry_csv(spark, data_dir), expected)


def test_read_zipped_daily_csv(spark, data_dir, deliveries):
    expected = [
        (
            source,
            name,
            record_no,
            *map(record.get, ("cnpj_fundo", "dt_comptc", *REPORTED_MEASURES)),
        )
        for _, source, name, content in deliveries
        if source.endswith(".zip") and fnmatchcase(name, DAILY)
        for record_no, record in enumerate(plain.records(content), 1)
    ]
    assert_rows(files.read_zipped_daily_csv(spark, data_dir), expected)


def test_layout_audit(spark, data_dir, deliveries):
    expected = []
    for name, delivery in plain.get_latest_deliveries(deliveries, "*.csv").items():
        header, rows = plain.split(delivery.content)
        is_daily = not name.startswith("cad_fi")
        key_columns = [
            key.upper()
            for key in plain.KEY_NAMES[: 3 if is_daily else 1]
            if key in header
        ]
        n_short = sum(len(row) < len(header) for row in rows)
        n_long = sum(len(row) > len(header) for row in rows)
        problems = {
            "empty": not header,
            "no_key": not key_columns,
            "no_date": is_daily and "dt_comptc" not in header,
            "surplus_fields": n_long,
        }
        problem = next(filter(problems.get, problems), "none")
        layout = ";".join(header).upper(), next(iter(key_columns), None)
        expected.append((name, *layout, len(rows), n_short, n_long, problem))
    assert_rows(files.audit_file_layouts(spark, data_dir), expected)


def test_process_registry_files(spark, data_dir, deliveries):
    assert_rows(
        files.process_registry_files(spark, data_dir), plain.clean_registry(deliveries)
    )


def test_process_daily_files(spark, data_dir, deliveries):
    assert_rows(
        files.process_daily_files(spark, data_dir), plain.clean_daily(deliveries)
    )


def test_process_raw_folder_summarizes_both_datasets(spark, data_dir, deliveries):
    def build_summary(dataset, pattern, rows):
        latest_files = plain.get_latest_deliveries(deliveries, pattern).values()
        n_read = sum(len(plain.split(file.content)[1]) for file in latest_files)
        return (
            dataset,
            len(latest_files),
            n_read,
            len(rows),
            len({row[0] for row in rows}),
            "written",
        )

    expected = [
        build_summary("registry", REGISTRY, plain.clean_registry(deliveries)),
        build_summary("daily", DAILY, plain.clean_daily(deliveries)),
    ]
    assert_rows(files.process_raw_folder(spark, data_dir), expected)


def test_process_new_files_only(spark, data_dir, deliveries):
    first_run = plain.get_latest_deliveries(
        delivery for delivery in deliveries if delivery[0] < datetime(2024, 8, 1)
    )
    expected = []
    for name, delivery in plain.get_latest_deliveries(deliveries, DAILY).items():
        action = "new"
        if name in first_run:
            action = (
                "kept" if first_run[name].content == delivery.content else "replaced"
            )
        values = [row[2] for row in plain.clean_daily([delivery])]
        expected.append(
            (name, action, len(values), plain.round_half_up(sum(values), 2))
        )
    assert_rows(files.process_new_files_only(spark, data_dir), expected)


def test_stream_landed_files(spark, data_dir, deliveries):
    latest_by_name = plain.get_latest_deliveries(deliveries)
    expected = [
        (*row, latest_by_name[row[-1]].source) for row in plain.clean_daily(deliveries)
    ]
    assert_rows(streams.stream_landed_files(spark, data_dir), expected)


def test_publish_lake_tables(spark, data_dir):
    count_sql_prefix = "SELECT count(*), count(DISTINCT cnpj_fundo) FROM lake_"
    expected = [
        (
            f"{name}_processed.parquet",
            True,
            *run_duckdb(data_dir, count_sql_prefix + name).fetchall()[0],
        )
        for name in ("cad_fi", "inf_diario")
    ]
    assert_rows(
        files.publish_lake_tables(spark, data_dir).drop("destination"), expected
    )


def test_end_to_end_returns_report_matches_reference(
    spark, data_dir, deliveries, tmp_path
):
    reports = plain.clean_daily(deliveries)
    rows_by_table = {
        "dim_fund": [
            {
                "fund_sk": fund_sk,
                "cnpj_fundo": key,
                "denom_social": name,
                "is_current": True,
            }
            for fund_sk, (key, name, *_) in enumerate(plain.clean_registry(deliveries))
        ],
        "fact_informe_diario": [
            {"informe_id": report_id, "cnpj_fundo": key, "dt_comptc": report_date}
            | {
                "vl_quota": plain.round_half_up(quote, 6),
                "capt_liquida_dia": plain.round_half_up(flow, 2),
            }
            for report_id, (key, report_date, _, quote, *_, flow, _) in enumerate(
                reports
            )
        ],
    }
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, []))[0],
            tmp_path / f"{name}.parquet",
        )
    report_df = files.files_to_returns_report(spark, data_dir)
    assert_matches_sql(report_df, tmp_path, reports_sql.DAILY_RETURNS_REPORT)
