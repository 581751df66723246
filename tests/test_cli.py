"""End-to-end CLI tests, from downloaded files to reports. The corrupt archives are synthetic."""

import inspect
from pathlib import Path

import pytest

from fundlake.cli import main
from fundlake.plans import reports
from fundlake.plans.warehouse import Warehouse
from fundlake.queries.catalog import get_all_queries
from fundlake.schemas import NOT_INFORMED
from fundlake.sources.parquet import read_parquet
from tests.builders import A, B, day, write_files, stop, make_text_file, make_zip
from tests.compare import assert_rows, collect_sorted_rows

RETURNS = [("FUNDO AÇÃO", A, day(3), 3, 50, 7)]


@pytest.fixture
def landing(spark, tmp_path):
    daily_csv = make_text_file(
        "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA;CAPTC_DIA",
        f"{A};2024-01-02;2;1",
        f"{A};2024-01-03;3,0;7",
    )
    downloads = {
        "cad_fi.csv": make_text_file("CNPJ_FUNDO;DENOM_SOCIAL", f"{A};FUNDO AÇÃO"),
        "inf_diario_fi_202401.zip": make_zip(("inf_diario_fi_202401.csv", daily_csv)),
    }
    return write_files(tmp_path / "landing", downloads)


def test_chained_stages_match_full_run(spark, landing, tmp_path):
    layers = ("raw", "processed", "lake", "warehouse", "reports")
    folders = [landing, *(str(tmp_path / layer) for layer in layers)]
    for command, source, target in zip(
        ("ingest", "process", "publish", "load", "report"), folders, folders[1:]
    ):
        assert main([command, source, target]) == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/reports/returns"), RETURNS)

    warehouse_paths = sorted((tmp_path / "warehouse").rglob("*"))
    assert main(["run", landing, str(tmp_path), "--as-of", "2024-09-01"]) == 0
    assert sorted((tmp_path / "warehouse").rglob("*")) == warehouse_paths
    assert_rows(spark.read.parquet(f"{tmp_path}/reports/returns"), RETURNS)


def test_corrupt_archive_causes_nonzero_exit_status(landing, tmp_path, capsys):
    Path(landing, "cut.zip").write_bytes(b"PK")
    assert main(["ingest", landing, str(tmp_path / "raw")]) == 1
    assert "failed" in capsys.readouterr().out
    assert (tmp_path / "raw" / "cad_fi.csv").exists()


def test_lists_describes_and_runs_queries(spark, data_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "quality_gate" in capsys.readouterr().out
    assert main(["queries", "quality_gate"]) == 0
    assert "null key" in capsys.readouterr().out
    assert (
        main(["query", "quality_gate", data_dir, "--output", str(tmp_path / "gate")])
        == 0
    )
    assert "passed" in spark.read.parquet(str(tmp_path / "gate")).columns


def test_corrections_propagate_to_refreshed_reports_and_analytics(
    spark, landing, tmp_path
):
    lake_dir = str(tmp_path / "lake")
    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["run", landing, str(tmp_path), "--as-of", "2024-09-01"]) == 0
    assert main(["refresh", warehouse_dir]) == 0

    daily_csv = make_text_file(
        "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA", f"{A};2024-01-03;1", f"{A};2025-01-02;4"
    )
    registry_csv = make_text_file("CNPJ_FUNDO;DENOM_SOCIAL", f"{A};RENAMED")
    write_files(
        Path(landing),
        {"cad_fi.csv": registry_csv, "inf_diario_fi_202501.csv": daily_csv},
    )
    for command in (
        ["run", landing, str(tmp_path)],
        ["merge-funds", lake_dir, warehouse_dir, "--as-of", "2025-01-03"],
        ["restate", lake_dir, warehouse_dir],
        ["reload", lake_dir, warehouse_dir, "2024-01"],
        ["compact", warehouse_dir],
        ["extend-calendar", warehouse_dir],
        ["tidy", warehouse_dir, "2024-01"],
        ["apply", lake_dir, warehouse_dir, warehouse_dir],
        ["refresh", warehouse_dir],
        [
            "query",
            "fund_fact_sheet",
            warehouse_dir,
            "--output",
            str(tmp_path / "sheets"),
        ],
    ):
        assert main(command) == 0

    returns_df = read_parquet(spark, f"{warehouse_dir}/returns").select(
        *reports.RETURNS_COLUMNS
    )
    assert_rows(
        returns_df,
        [("RENAMED", A, day(3), 1, -50, 0), ("RENAMED", A, day(368), 4, 300, 0)],
    )
    drawdowns_df = read_parquet(spark, f"{warehouse_dir}/drawdowns")
    assert collect_sorted_rows(drawdowns_df, "drawdown_pct") == [(-50,), (0,), (0,)]
    assert Warehouse(spark, warehouse_dir).calendar.read().count() == 368
    fact_sheets_df = spark.read.parquet(str(tmp_path / "sheets"))
    assert collect_sorted_rows(fact_sheets_df, "denom_social", "vl_quota") == [
        ("RENAMED", 4)
    ]


def test_incremental_update_applies_changes_after_interruption(
    spark, landing, tmp_path, monkeypatch, capsys
):
    command = ["update", landing, str(tmp_path)]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def write_daily_file(month, *records):
        content = make_text_file("CNPJ_FUNDO;DT_COMPTC;VL_QUOTA", *records)
        write_files(Path(landing), {f"inf_diario_fi_{month}.csv": content})

    def read_returns():
        report_df = read_parquet(spark, f"{warehouse.root}/returns")
        return collect_sorted_rows(report_df, "denom_social", "retorno_diario_pct")

    write_daily_file(
        202403, f"{A};2024-01-03;4", f"{B};2024-03-01;10", f"{B};2024-03-04;11"
    )
    assert main(command) == 0
    assert read_returns() == [("FUNDO AÇÃO", 100), (NOT_INFORMED, 10)]

    # February's file arrives last, but March's restatement of 3 January still takes precedence.
    write_daily_file(202402, f"{A};2024-01-02;1", f"{A};2024-01-03;9")
    registry_csv = make_text_file("CNPJ_FUNDO;DENOM_SOCIAL", f"{B};LATE")
    write_files(Path(landing), {"cad_fi_2.csv": registry_csv, "cut.zip": b"PK"})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("fundlake.plans.update.upsert_reports", stop)
        main(command)
    assert main(command) == 1
    assert "kept" in capsys.readouterr().out
    assert read_returns() == [("FUNDO AÇÃO", 300), ("LATE", 10)]
    assert (warehouse.facts.read().count(), warehouse.calendar.read().count()) == (
        4,
        63,
    )

    # Redeliver March without two reports: one reverts to February's value, the other is archived.
    write_daily_file(202403, f"{B};2024-03-01;10")
    main(command)
    assert read_returns() == [("FUNDO AÇÃO", 800)]
    assert collect_sorted_rows(
        warehouse.side_table("archived_facts").read(), "vl_quota"
    ) == [(11,)]


def test_query_guide_matches_query_docstrings():
    guide = Path(__file__).parents[1].joinpath("docs", "queries.md").read_text()
    for name, query in get_all_queries().items():
        assert f"### {name}\n\n{inspect.getdoc(query)}\n" in guide
