"""Correcting stored facts: restatements, withdrawals, reloaded months and repeated loads.

Each job rewrites only the months it affects, in a single change of the fact table, and
announces the funds and dates that it touches, so that stored reports can follow.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.columns import union_all
from fundlake.operators.constraints import conform_types, fits_types
from fundlake.operators.dedup import keep_last
from fundlake.operators.joins import filter_existing_keys, filter_new_keys
from fundlake.plans.load import read_facts_for_months
from fundlake.plans.versions import label_actions
from fundlake.plans.warehouse import LoadResult, Warehouse
from fundlake.schemas import REPORT_DATE, FACT, FILE_NAME, FUND, MEASURES, REPORT_ID
from fundlake.session import materialize
from fundlake.sources.table import Table


def upsert_reports(warehouse: Warehouse, daily: DataFrame) -> DataFrame:
    """Merge lake rows into the facts, so that a correction replaces the stored values.

    Per fund and date the row of the latest file overwrites the latest stored row, or is inserted.
    Rows of unknown funds and rows that do not fit are ignored. Returns the whole fact table with
    each row's ``action``: 'kept', 'updated' or 'inserted'.
    """
    facts = warehouse.facts
    latest = keep_last(
        daily.select(FUND, REPORT_DATE, *MEASURES, FILE_NAME),
        [FUND, REPORT_DATE],
        [FILE_NAME],
    ).drop(FILE_NAME)
    offered = conform_types(latest.where(fits_types(latest, FACT.schema)), FACT.schema)
    targets = keep_last(
        read_facts_for_months(warehouse, daily), [FUND, REPORT_DATE], [REPORT_ID]
    ).select(FUND, REPORT_DATE, REPORT_ID, F.struct(*MEASURES).alias("on_record"))
    compared = offered.join(targets, [FUND, REPORT_DATE], "left")
    differing = compared.where(~F.struct(*MEASURES).eqNullSafe(F.col("on_record")))
    changes = materialize(
        filter_existing_keys(
            differing.drop("on_record"), warehouse.funds.read(), [FUND]
        ),
        "changes",
    )

    highest_id = facts.highest_id()
    # Stored on their own, a few updates are seen to be few, and the facts join them unshuffled.
    updates = materialize(changes.where(F.col(REPORT_ID).isNotNull()), "updates")
    if months := facts.partitions_of(changes):
        warehouse.announce_correction(updates)
        inserts, reserved = facts.number(
            changes.where(F.col(REPORT_ID).isNull()), highest_id
        )
        untouched = facts.read(months).join(updates, REPORT_ID, "left_anti")
        facts.replace(union_all([untouched, updates, inserts]), months, reserved)

    updated = updates.select(REPORT_ID, F.lit("updated").alias("action"))
    return label_actions(facts.read(), REPORT_ID, updated, highest_id, "inserted")


def withdraw_reports(
    warehouse: Warehouse, withdrawn: DataFrame, archive: Table
) -> None:
    """Move the facts of the funds and dates in ``withdrawn`` to ``archive``.

    Rows are archived first and never twice, so a stopped run can be repeated.
    """
    facts = warehouse.facts
    if months := facts.partitions_of(withdrawn):
        stored = facts.read(months)
        archived = archive.create(FACT.schema).read()
        leaving = filter_existing_keys(stored, withdrawn, [FUND, REPORT_DATE])
        archive.append(leaving.join(archived, REPORT_ID, "left_anti"))
        facts.reserve_ids()
        warehouse.announce_correction(withdrawn)
        facts.replace(filter_new_keys(stored, withdrawn, [FUND, REPORT_DATE]), months)


def reload_month(warehouse: Warehouse, daily: DataFrame, month: date) -> LoadResult:
    """Replace the stored facts of the month of ``month`` with the lake's rows of known funds.

    If the lake has none, or a value does not fit, the table stays as it is.
    """
    first = month.replace(day=1)
    in_month = daily.where(
        F.col(REPORT_DATE).between(F.lit(first), F.last_day(F.lit(first)))
    )
    known = filter_existing_keys(in_month, warehouse.funds.read(), [FUND])
    warehouse.announce_correction(warehouse.facts.read([first]))
    return warehouse.facts.insert(known, tie_break=[FILE_NAME], replacing=[first])


def compact_facts(warehouse: Warehouse, archive: Table) -> DataFrame:
    """Keep the row with the highest id of each fund and date, and move the rest to ``archive``.

    Returns the compacted table with ``n_removed``, and ``n_conflicting`` for the removed rows whose
    measures differed. Rows are archived first and never twice, so a stopped run can be repeated.
    """
    facts = warehouse.facts
    variants = (
        facts.read()
        .groupBy(FUND, REPORT_DATE, *MEASURES)
        .agg(F.count("*").alias("copies"), F.max(REPORT_ID).alias(REPORT_ID))
    )
    tallies = variants.groupBy(FUND, REPORT_DATE).agg(
        F.max(REPORT_ID).alias("kept_id"),
        (F.sum("copies") - 1).alias("n_removed"),
        (F.sum("copies") - F.max_by("copies", REPORT_ID)).alias("n_conflicting"),
    )
    repeated = materialize(tallies.where(F.col("n_removed") > 0), "repeated")

    archived = archive.create(FACT.schema).read()
    if months := facts.partitions_of(repeated):
        marked = facts.read(months).join(
            repeated.select(FUND, REPORT_DATE, "kept_id"), [FUND, REPORT_DATE], "left"
        )
        is_kept = F.col(REPORT_ID) == F.coalesce("kept_id", REPORT_ID)
        archive.append(marked.where(~is_kept).join(archived, REPORT_ID, "left_anti"))
        warehouse.announce_correction(repeated)
        facts.replace(marked.where(is_kept), months)

    counts = ["n_removed", "n_conflicting"]
    by_kept_row = repeated.select(F.col("kept_id").alias(REPORT_ID), *counts)
    return facts.read().join(by_kept_row, REPORT_ID, "left").na.fill(0, counts)
