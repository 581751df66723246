"""Streaming jobs that maintain the fact table and the fund version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlake.functions.dates import date_literal
from fundlake.operators.columns import drop_null_rows, union_all
from fundlake.operators.constraints import fits_types
from fundlake.operators.dedup import keep_first
from fundlake.operators.joins import filter_existing_keys
from fundlake.plans.cleaning import parse_daily_keys, parse_measures
from fundlake.plans.load import load_facts
from fundlake.plans.versions import HISTORY_COLUMNS, build_version_history
from fundlake.plans.warehouse import Warehouse
from fundlake.schemas import REPORT_DATE, EXTRACT_DATE, FACT, FUND, MEASURES, ROW_ID
from fundlake.session import materialize
from fundlake.sources.table import Table
from fundlake.streaming.batches import MicroBatch, StreamConfig, upsert


def load_arriving_facts(
    raw_daily: DataFrame, schedule: StreamConfig, warehouse: Warehouse
) -> StreamingQuery:
    """Clean raw rows and load the first valid report for each known fund and date.

    Rows are deduplicated against the fact table itself. This drops duplicates however late they
    arrive, without a state store that would grow as large as the table.
    """
    parsed_df = parse_measures(parse_daily_keys(raw_daily)).select(
        ROW_ID, FUND, REPORT_DATE, *MEASURES
    )

    def process_batch(batch: MicroBatch) -> None:
        valid_df = drop_null_rows(batch.rows, [FUND, REPORT_DATE]).where(
            fits_types(parsed_df, FACT.schema)
        )
        load_facts(
            warehouse,
            materialize(keep_first(valid_df, [FUND, REPORT_DATE], [ROW_ID]), "reports"),
        )

    return schedule.start(parsed_df, process_batch)


def maintain_versions(
    extracts: DataFrame, schedule: StreamConfig, history: Table, sightings: Table
) -> StreamingQuery:
    """Maintain the fund version ``history`` from registry extracts arriving in any order.

    A late extract can split a version, and rebuilding it requires the subsequent extracts. These
    are stored in ``sightings``, ideally partitioned by date. Versions that start before a batch's
    earliest extract summarize all older extracts, so an in-order batch does not reread them.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.append(sightings, batch.rows.distinct())
        min_extract_date = date_literal(batch.rows.agg(F.min(EXTRACT_DATE)).first()[0])
        source_dfs = [sightings.read().where(F.col(EXTRACT_DATE) >= min_extract_date)]
        if history.exists():
            prior_versions_df = history.read().where(
                F.col("valid_from") < min_extract_date
            )
            source_dfs.append(
                prior_versions_df.withColumnRenamed("valid_from", EXTRACT_DATE)
            )
        affected_df = filter_existing_keys(union_all(source_dfs), batch.rows, [FUND])
        upsert(
            history,
            build_version_history(affected_df).select(FUND, *HISTORY_COLUMNS),
            [FUND],
        )

    return schedule.start(extracts, process_batch)
