"""Command-line interface for pipeline stages, warehouse maintenance and named queries.

Each command prints its result. The exit status is 1 if an archive was corrupt, a dataset failed
validation, a table could not be published or a load was rejected, so schedulers detect the failure.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.quality import count_rows_by_stage
from fundlake.plans import calendar, corrections, end_to_end, lake, refresh
from fundlake.plans.export import export_warehouse, load_database
from fundlake.plans.ingest import ingest
from fundlake.plans.load import load_warehouse
from fundlake.plans.processing import process_raw
from fundlake.plans.update import update_all_stages, update_from_lake
from fundlake.plans.versions import merge_versions
from fundlake.plans.warehouse import Warehouse
from fundlake.queries.catalog import get_all_queries
from fundlake.session import build_session, create_local_dataframe, temporary_scratch
from fundlake.settings import DATABASE_CONNECTIONS
from fundlake.sources import storage
from fundlake.sources.database import Database
from fundlake.sources.parquet import read_parquet
from fundlake.sources.table import Table
from fundlake.streaming.batches import StreamConfig
from fundlake.streaming.deliveries import LiveLake, clean_arrivals, read_landing_stream

MAX_DISPLAY_ROWS = 50
FAILURE_STATUSES = ("failed", "invalid", "refused")
# JDBC credentials are read from environment variables to keep them off the command line.
DB_CREDENTIAL_ENV_VARS = {
    "user": "FUNDLAKE_DB_USER",
    "password": "FUNDLAKE_DB_PASSWORD",
}

_LOAD_SCHEMA = "rows_added long, status string"

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(_describe(args.name))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fundlake").setLevel(logging.INFO)
    spark = build_session()
    with temporary_scratch(spark):
        result_df = args.job(spark, args)
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
        if args.command == "query" or "status" not in result_df.columns:
            return 0
        return (
            0
            if result_df.where(F.col("status").isin(*FAILURE_STATUSES)).isEmpty()
            else 1
        )


def _ingest(spark: SparkSession, given: Arguments) -> DataFrame:
    """Extract the downloads in a landing directory into a raw directory."""
    manifest = Table(spark, given.record or f"{given.raw.rstrip('/')}.record")
    return ingest(spark, given.landing, given.raw, record=manifest)


def _process(spark: SparkSession, given: Arguments) -> DataFrame:
    """Clean and validate the raw files and write them to two Parquet tables."""
    return process_raw(spark, given.raw, given.processed, given.date_formats)


def _publish(spark: SparkSession, given: Arguments) -> DataFrame:
    """Copy the processed tables to the lake."""
    return lake.with_status(
        lake.publish(spark, given.processed, given.lake, given.prefix)
    )


def _load(spark: SparkSession, given: Arguments) -> DataFrame:
    """Load funds, calendar and facts from the lake into the warehouse."""
    warehouse = Warehouse(spark, given.warehouse)
    return load_warehouse(
        _get_lake(given), warehouse, given.as_of, given.calendar, not given.append
    )


def _report(spark: SparkSession, given: Arguments) -> DataFrame:
    """Write the returns and drawdown reports for a warehouse."""
    return count_rows_by_stage(
        end_to_end.write_reports(Warehouse(spark, given.warehouse), given.reports)
    )


def _run(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run the full pipeline, writing each stage to a directory under one root."""
    return end_to_end.run_all_stages(
        spark, given.landing, given.root, given.as_of, date_formats=given.date_formats
    ).volumes


def _update(spark: SparkSession, given: Arguments) -> DataFrame:
    """Incrementally process new downloads, including corrections, and refresh the reports."""
    return update_all_stages(spark, given.landing, given.root, given.as_of)


def _merge_funds(spark: SparkSession, given: Arguments) -> DataFrame:
    """Expire fund versions that differ from the lake's registry and insert new ones."""
    registry_df = read_parquet(spark, _get_lake(given).registry)
    merged_df = merge_versions(
        Warehouse(spark, given.warehouse), registry_df, given.as_of
    )
    return merged_df.groupBy("action").count()


def _restate(spark: SparkSession, given: Arguments) -> DataFrame:
    """Upsert the lake's reports into the fact table, so corrections replace stored values."""
    daily_df = read_parquet(spark, _get_lake(given).daily)
    merged_df = corrections.upsert_reports(Warehouse(spark, given.warehouse), daily_df)
    return merged_df.groupBy("action").count()


def _reload(spark: SparkSession, given: Arguments) -> DataFrame:
    """Overwrite one month of facts with data from the lake."""
    daily_df = read_parquet(spark, _get_lake(given).daily)
    result = corrections.reload_month(
        Warehouse(spark, given.warehouse), daily_df, given.month
    )
    return create_local_dataframe(spark, [(result.n_rows, result.status)], _LOAD_SCHEMA)


def _compact(spark: SparkSession, given: Arguments) -> DataFrame:
    """Deduplicate facts by fund and date, moving duplicates to the archived_facts table."""
    warehouse = Warehouse(spark, given.warehouse)
    archive = warehouse.side_table("archived_facts")
    corrections.compact_facts(warehouse, archive)
    return count_rows_by_stage(
        {"kept": warehouse.facts.read(), "archived": archive.read()}
    )


def _extend_calendar(spark: SparkSession, given: Arguments) -> DataFrame:
    """Add missing calendar dates between the earliest and latest fact."""
    result = calendar.extend_calendar(Warehouse(spark, given.warehouse))
    return create_local_dataframe(spark, [(result.n_rows, result.status)], _LOAD_SCHEMA)


def _refresh(spark: SparkSession, given: Arguments) -> DataFrame:
    """Incrementally refresh the warehouse's returns and drawdowns tables."""
    return count_rows_by_stage(
        refresh.refresh_reports(Warehouse(spark, given.warehouse))
    )


def _apply(spark: SparkSession, given: Arguments) -> DataFrame:
    """Merge the lake's funds and reports into the warehouse, and refresh both reports."""
    warehouse = Warehouse(spark, given.warehouse)
    return update_from_lake(
        _get_lake(given), warehouse, given.reports, given.as_of
    ).volumes


def _tidy(spark: SparkSession, given: Arguments) -> DataFrame:
    """Compact the small files in one month of facts into large, sorted files."""
    facts = Warehouse(spark, given.warehouse).facts
    return count_rows_by_stage(
        {"rewritten": facts.replace(facts.read([given.month]), [given.month])}
    )


def _export(spark: SparkSession, given: Arguments) -> DataFrame:
    """Copy the warehouse's new rows to a relational database."""
    return export_warehouse(
        Warehouse(spark, given.warehouse), _get_database(spark, given)
    )


def _load_database(spark: SparkSession, given: Arguments) -> DataFrame:
    """Append the lake's funds and reports to a relational database that assigns their keys."""
    tables = (
        read_parquet(spark, path)
        for path in (_get_lake(given).registry, _get_lake(given).daily)
    )
    return create_local_dataframe(
        spark, [[load_database(_get_database(spark, given), *tables)]], "status string"
    )


def _watch(spark: SparkSession, given: Arguments) -> DataFrame:
    """Clean and stream daily files from a landing directory into a live lake table."""
    live_lake = LiveLake.at(spark, given.lake)
    stream_config = StreamConfig(storage.join(given.lake, "progress"), given.interval)
    stream_df = read_landing_stream(spark, given.landing)
    clean_arrivals(
        stream_df, stream_config, given.landing, live_lake
    ).awaitTermination()
    if not live_lake.daily.exists():
        return count_rows_by_stage({"daily": spark.range(0)})
    return count_rows_by_stage(
        {"daily": live_lake.daily.read(), "set_aside": live_lake.set_aside.read()}
    )


def _query(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run a named query on a directory of tables, or an analysis on a warehouse."""
    result_df = get_all_queries()[given.name](spark, given.tables)
    if not given.output:
        return result_df
    result_df.write.parquet(given.output)
    return count_rows_by_stage(
        {given.name: spark.read.parquet(storage.escape_glob(given.output))}
    )


def _describe(name: str | None) -> str:
    descriptions = {
        name: inspect.getdoc(query) for name, query in get_all_queries().items()
    }
    if name:
        return descriptions[name]
    return "\n".join(
        f"{name:31}{text.splitlines()[0]}" for name, text in descriptions.items()
    )


def _get_database(spark: SparkSession, given: Arguments) -> Database:
    if given.connections:
        spark.conf.set(DATABASE_CONNECTIONS.name, given.connections)
    credentials = {
        name: os.environ[key]
        for name, key in DB_CREDENTIAL_ENV_VARS.items()
        if key in os.environ
    }
    return Database(spark, given.jdbc_url, credentials)


def _get_lake(given: Arguments) -> lake.Lake:
    return lake.Lake.at(storage.join(given.lake, given.prefix))


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fundlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    ingest_cmd = add_command("ingest", _ingest, "landing", "raw")
    process_cmd = add_command("process", _process, "raw", "processed")
    publish_cmd = add_command("publish", _publish, "processed", "lake")
    load_cmd = add_command("load", _load, "lake", "warehouse")
    add_command("report", _report, "warehouse", "reports")
    run_cmd = add_command("run", _run, "landing", "root")
    update_cmd = add_command("update", _update, "landing", "root")
    merge_funds_cmd = add_command("merge-funds", _merge_funds, "lake", "warehouse")
    restate_cmd = add_command("restate", _restate, "lake", "warehouse")
    reload_cmd = add_command("reload", _reload, "lake", "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("extend-calendar", _extend_calendar, "warehouse")
    add_command("refresh", _refresh, "warehouse")
    tidy_cmd = add_command("tidy", _tidy, "warehouse")
    apply_cmd = add_command("apply", _apply, "lake", "warehouse", "reports")
    export_cmd = add_command("export", _export, "warehouse", "jdbc_url")
    load_db_cmd = add_command("load-database", _load_database, "lake", "jdbc_url")
    watch_cmd = add_command("watch", _watch, "landing", "lake")
    query_cmd = add_command("query", _query)
    queries_cmd = subparsers.add_parser(
        "queries", help="List the named queries, or explain one."
    )

    for subparser in (
        publish_cmd,
        load_cmd,
        merge_funds_cmd,
        restate_cmd,
        reload_cmd,
        apply_cmd,
        load_db_cmd,
    ):
        subparser.add_argument(
            "--prefix", default=lake.DEFAULT_PREFIX, help="folder inside the lake"
        )
    for subparser in (load_cmd, run_cmd, update_cmd, merge_funds_cmd, apply_cmd):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    for subparser in (reload_cmd, tidy_cmd):
        subparser.add_argument("month", type=_parse_month, help="such as 2024-01")
    for subparser in (process_cmd, run_cmd):
        subparser.add_argument(
            "--date-formats",
            nargs="+",
            default=(),
            help="such as yyyy-MM-dd dd/MM/yyyy",
        )
    for subparser in (export_cmd, load_db_cmd):
        subparser.add_argument(
            "--connections", type=int, help="parallel database connections"
        )
    ingest_cmd.add_argument(
        "--record", help="where to list the written files; default: RAW.record"
    )
    load_cmd.add_argument(
        "--append", action="store_true", help="also add reports that are stored"
    )
    load_cmd.add_argument(
        "--calendar",
        nargs=2,
        metavar=("FIRST", "LAST"),
        type=date.fromisoformat,
        default=(calendar.DEFAULT_START, calendar.DEFAULT_END),
        help="days to put into an empty calendar",
    )
    watch_cmd.add_argument(
        "--interval", help="such as '1 minute'; default: stop when caught up"
    )
    queries_cmd.add_argument(
        "name", nargs="?", choices=get_all_queries(), metavar="name"
    )
    query_cmd.add_argument("name", choices=get_all_queries(), metavar="name")
    query_cmd.add_argument("tables")
    query_cmd.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    return parser
