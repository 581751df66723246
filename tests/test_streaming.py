"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

import os
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fundlake.functions.dates import month_start
from fundlake.plans.load import load_funds
from fundlake.plans.refresh import ReportTable
from fundlake.queries.snapshot import SCHEMAS
from fundlake.sources.table import Table
from fundlake.streaming import deliveries, loading, reports
from fundlake.streaming.alerts import raise_drawdown_alerts
from fundlake.streaming.batches import StreamConfig
from tests import builders as build
from tests.builders import A, B, day, facts, fund, make_report
from tests.compare import assert_rows, collect_sorted_rows


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda name, **table_options: Table(
        spark, str(tmp_path / name), **table_options
    )


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """``feed(job, first_df, second_df, dies_after=table)`` runs a job over two micro-batches.

    In the second batch, the job fails right after writing to ``table`` and is then restarted.
    """
    input_dir = str(tmp_path / "inbox")
    stream_config = StreamConfig(str(tmp_path / "progress"))

    def run_batches(job, first_df, second_df, dies_after):
        def run_stream():
            job(
                spark.readStream.schema(first_df.schema).parquet(input_dir),
                stream_config,
            ).awaitTermination()

        first_df.write.parquet(input_dir)
        run_stream()
        second_df.write.parquet(input_dir, mode="append")
        with monkeypatch.context() as patch:
            for method in ("append", "replace"):
                patch.setattr(
                    dies_after,
                    method,
                    partial(_apply_change_then_stop, getattr(dies_after, method)),
                )
            with pytest.raises(StreamingQueryException, match="the job was stopped"):
                run_stream()
        run_stream()

    return run_batches


def _apply_change_then_stop(change, *arguments, **options):
    build.stop(change(*arguments, **options))


def test_corrections_replace_position_but_late_reports_do_not(feed, new_table):
    positions = new_table("positions")
    first_df = facts(make_report(A, 5, 10), make_report(B, 5, 10))
    second_df = facts(
        make_report(A, 4, 99, informe_id=3), make_report(B, 5, None, informe_id=4)
    )
    feed(
        partial(reports.maintain_positions, positions=positions),
        first_df,
        second_df,
        positions,
    )
    actual = collect_sorted_rows(
        positions.read(), "cnpj_fundo", "vl_quota", "n_reports", "peak_quote"
    )
    assert actual == [(A, 10, 2, 99), (B, None, 2, 10)]


def test_late_report_recomputes_adjacent_returns(spark, feed, new_table, tmp_path):
    returns = ReportTable(spark, str(tmp_path / "returns"))
    seen = new_table("seen")
    funds_df = build.make_fund_versions(fund(A))
    job = partial(reports.maintain_returns, funds=funds_df, report=returns, seen=seen)
    first_df = facts(make_report(A, 1, 100, 1), make_report(A, 3, 120, 4))
    feed(job, first_df, facts(make_report(A, 2, 80, 2, informe_id=3)), dies_after=seen)
    actual = collect_sorted_rows(
        returns.read(), "dt_comptc", "retorno_diario_pct", "media_movel_captacao_7d"
    )
    assert actual == [(day(2), -20, 2), (day(3), 50, 3)]


def test_restatement_retracts_previously_counted_flow(feed, new_table):
    counted = new_table("counted", partition_by=month_start("dt_comptc"))
    totals = new_table("totals")
    funds_df = build.make_fund_versions(fund(A))
    job = partial(
        reports.maintain_weekly_flows, funds=funds_df, totals=totals, counted=counted
    )
    first_df = build.lake_daily(
        *(
            make_report(A, day_number, flow=10, file_name="b.csv")
            for day_number in (1, 7)
        )
    )
    second_df = build.lake_daily(
        make_report(A, 1, flow=500, file_name="a.csv"),
        make_report(A, 7, flow=3, file_name="c.csv"),
    )
    feed(job, first_df, second_df, dies_after=totals)
    assert collect_sorted_rows(
        totals.read(), "week_start", "n_reports", "net_flow"
    ) == [(day(1), 2, 13)]


@pytest.mark.parametrize("dies_after", ["alerts", "watch"])
def test_drawdown_alert_stays_open_until_price_recovers_to_peak(
    feed, new_table, dies_after
):
    tables = {name: new_table(name) for name in ("alerts", "watch")}
    daily_prices = [
        (1, 100),
        (2, 90),
        (3, 80),
        (1, 500),
        (4, 99),
        (5, 85),
        (6, 100),
        (7, 0),
        (8, 50),
    ]
    facts_df = facts(*(make_report(A, *daily_price) for daily_price in daily_prices))
    first_df = facts_df.where("informe_id <= 2")
    second_df = facts_df.where("informe_id > 2")
    feed(
        partial(raise_drawdown_alerts, **tables),
        first_df,
        second_df,
        tables[dies_after],
    )
    assert collect_sorted_rows(
        tables["alerts"].read(), "informe_id", "drawdown_pct"
    ) == [(2, -10), (9, -50)]


def test_late_extract_splits_existing_version(feed, new_table):
    def make_extracts(*observations):
        rows = [
            fund(A, name, extract_date=day(day_number))
            for day_number, name in observations
        ]
        return build.make_df(SCHEMAS["cad_fi_extracts"], rows)

    history = new_table("history")
    observations_table = new_table("sightings")
    job = partial(
        loading.maintain_versions, history=history, sightings=observations_table
    )
    feed(
        job,
        make_extracts((1, "ONE"), (9, "ONE")),
        make_extracts((5, "TWO")),
        dies_after=observations_table,
    )
    assert collect_sorted_rows(
        history.read(), "valid_from", "valid_to", "denom_social"
    ) == [
        (day(1), day(5), "ONE"),
        (day(5), day(9), "TWO"),
        (day(9), None, "ONE"),
    ]


def test_in_order_extract_extends_version_history(feed, new_table):
    def make_extract(day_number, *funds):
        rows = [row | {"extract_date": day(day_number)} for row in funds]
        return build.make_df(SCHEMAS["cad_fi_extracts"], rows)

    history = new_table("history")
    job = partial(
        loading.maintain_versions, history=history, sightings=new_table("sightings")
    )
    feed(
        job,
        make_extract(1, fund(A), fund(B)),
        make_extract(5, fund(A), fund(B, "NEW")),
        dies_after=history,
    )
    assert collect_sorted_rows(
        history.read(), "cnpj_fundo", "valid_from", "valid_to"
    ) == [
        (A, day(1), None),
        (B, day(1), day(5)),
        (B, day(5), None),
    ]


def test_fact_load_deduplicates_by_fund_and_date(feed, warehouse):
    load_funds(warehouse, build.registry(fund(A)))
    report_date = "2024-01-02"
    first_df = build.raw_daily(
        (A, report_date, "1e15"), (A, report_date, "1"), (B, report_date, "2")
    )
    second_df = build.raw_daily(
        (A, report_date, "3"), (A, "2014-01-02", "4"), first_id=4
    )
    feed(
        partial(loading.load_arriving_facts, warehouse=warehouse),
        first_df,
        second_df,
        warehouse.facts,
    )
    assert collect_sorted_rows(warehouse.facts.read(), "vl_quota") == [(1,), (4,)]


def test_delivery_counts_accumulate_across_batches(feed, new_table):
    landed_at = F.lit(datetime(2024, 1, 20, 23, 59).isoformat()).cast("timestamp_ntz")
    first_df = build.raw_daily((A, "2024-01-06"), (A, "2024-01-21"), ("junk", "junk"))
    second_df = build.raw_daily((A, "2024-01-05"), (A, "junk"))
    batches = (df.withColumn("landed_at", landed_at) for df in (first_df, second_df))
    counts = new_table("counts")
    feed(
        partial(deliveries.monitor_deliveries, counts=counts),
        *batches,
        dies_after=counts,
    )
    assert_rows(counts.read(), [(day(20), 5, 1, 1, 1, 1, 1, 15)])


def test_landing_stream_keeps_latest_valid_delivery(spark, tmp_path):
    lake = deliveries.LiveLake.at(spark, str(tmp_path / "lake"))
    landing_dir = tmp_path / "landing"
    stream_config = StreamConfig(str(tmp_path / "progress"))

    def write_delivery(name, mtime, share_price):
        content = build.make_text_file(
            "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA", f"{A};2024-01-02;{share_price}"
        )
        build.write_files(
            landing_dir, {name: build.make_zip(("inf_diario_fi_1.csv", content))}
        )
        os.utime(landing_dir / name, (mtime, mtime))

    def run_stream():
        stream_df = deliveries.read_landing_stream(spark, str(landing_dir))
        deliveries.clean_arrivals(
            stream_df, stream_config, str(landing_dir), lake
        ).awaitTermination()

    write_delivery("issued.zip", 200, "2")
    run_stream()
    write_delivery("older.zip", 100, "1")
    # Both invalid files are synthetic.
    write_delivery("malformed.zip", 300, "3;surplus")
    build.write_files(landing_dir, {"cut.zip": b"PK"})
    run_stream()
    assert collect_sorted_rows(lake.daily.read(), "source_name", "vl_quota") == [
        ("issued.zip", 2)
    ]
    quarantined = collect_sorted_rows(lake.set_aside.read(), "source_name", "problem")
    assert quarantined == [("cut.zip", "damaged"), ("malformed.zip", "surplus_fields")]


def test_stream_with_new_checkpoint_is_not_treated_as_replay(
    spark, new_table, tmp_path
):
    table = new_table("table")
    input_dir = str(tmp_path / "inbox")
    spark.range(1).write.parquet(input_dir)
    for attempt in range(2):
        stream_df = spark.readStream.schema("id long").parquet(input_dir)
        stream_config = StreamConfig(str(tmp_path / "progress"))
        stream_config.start(
            stream_df, lambda batch: batch.append(table, batch.rows)
        ).awaitTermination()
        (tmp_path / "progress").rename(tmp_path / f"progress-{attempt}")
    assert table.read().count() == 2
