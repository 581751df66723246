"""Load raw daily rows, quarantining every rejected row with its rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.constraints import fits_types
from fundlake.operators.joins import lookup_join
from fundlake.plans.cleaning import deduplicate_daily, parse_daily_keys, parse_measures
from fundlake.plans.load import read_facts_for_months
from fundlake.plans.warehouse import Warehouse
from fundlake.schemas import REPORT_DATE, FACT, FUND, MEASURES, ROW_ID
from fundlake.session import materialize
from fundlake.sources.table import Table


def load_or_quarantine(
    warehouse: Warehouse, raw_df: DataFrame, quarantine: Table, delivery: str
) -> DataFrame:
    """Load each raw row into the fact table, or write it unchanged to ``quarantine``.

    Returns each ``row_id`` with its cleaned key and date and the first ``outcome`` that applies:
    'bad_key', 'bad_date', 'duplicate' (within its file), 'unknown_fund', 'already_stored',
    'overflow' or 'loaded'. Both tables checkpoint ``delivery`` in their metadata, so the call is
    idempotent: a retry resumes an interrupted load and is a no-op after a completed one.
    """
    checkpoint_key = f"delivery:{delivery}"
    if not warehouse.facts.note(checkpoint_key):
        validated = materialize(_validate_first_records(warehouse, raw_df), "findings")
        accepted = validated.where(F.col("outcome") == "loaded")
        if quarantine.note(checkpoint_key):
            # Rows quarantined by the interrupted run stay quarantined, even if they are now valid.
            accepted = accepted.join(
                _read_quarantined_rows(quarantine, delivery), ROW_ID, "left_anti"
            )
        else:
            rejected = _get_rejected_rows(raw_df, validated).withColumn(
                "delivery", F.lit(delivery)
            )
            quarantine.append(rejected, {checkpoint_key: True})
        reports = accepted.select(ROW_ID, FUND, REPORT_DATE, *MEASURES)
        warehouse.facts.insert(
            reports, tie_break=[ROW_ID], notes={checkpoint_key: True}
        )

    parsed_keys = parse_daily_keys(raw_df).select(ROW_ID, FUND, REPORT_DATE)
    outcomes = parsed_keys.join(
        _read_quarantined_rows(quarantine, delivery), ROW_ID, "left"
    )
    return outcomes.na.fill({"outcome": "loaded"})


def replay_unknown_funds(
    warehouse: Warehouse, quarantine: Table, delivery: str
) -> DataFrame:
    """Revalidate the rows of ``delivery`` quarantined as 'unknown_fund' and load those that pass.

    Returns each quarantined row of the delivery with its cleaned key and date, ``first_outcome``
    and new ``outcome``. The new outcomes are written first, then the facts, and only then are the
    loaded rows deleted from the quarantine, so a retry resumes an interrupted replay.
    """
    in_delivery = F.col("delivery") == delivery
    outcome = F.col("outcome")
    is_loaded = in_delivery & (outcome == "loaded")
    replay_key = f"replays:{delivery}"
    original = revalidated = quarantine.read()
    if original.where(is_loaded).isEmpty():
        pending = original.where(in_delivery & (outcome == "unknown_fund"))
        new_outcomes = _validate_first_records(warehouse, pending).where(
            outcome != "unknown_fund"
        )
        new_outcomes = new_outcomes.select(
            F.lit(delivery).alias("delivery"), ROW_ID, outcome.alias("new")
        )
        new_outcomes = materialize(new_outcomes, "verdicts")
        if not new_outcomes.isEmpty():
            updated = original.join(new_outcomes, ["delivery", ROW_ID], "left")
            updated = updated.withColumn("outcome", F.coalesce("new", outcome))
            revalidated = quarantine.replace(
                updated, notes={replay_key: quarantine.note(replay_key, 0) + 1}
            )

    if not revalidated.where(is_loaded).isEmpty():
        if warehouse.facts.note(replay_key) != quarantine.note(replay_key):
            cleaned = parse_measures(parse_daily_keys(revalidated.where(is_loaded)))
            reports = cleaned.select(ROW_ID, FUND, REPORT_DATE, *MEASURES)
            warehouse.facts.insert(
                reports, [ROW_ID], notes={replay_key: quarantine.note(replay_key)}
            )
        # A rejected insert does not advance the checkpoint, so its rows stay in quarantine.
        if warehouse.facts.note(replay_key) == quarantine.note(replay_key):
            quarantine.replace(revalidated.where(~is_loaded))

    old_outcomes = parse_daily_keys(original.where(in_delivery))
    old_outcomes = old_outcomes.select(
        ROW_ID, FUND, REPORT_DATE, outcome.alias("first_outcome")
    )
    return old_outcomes.join(
        revalidated.where(in_delivery).select(ROW_ID, "outcome"), ROW_ID
    )


def _validate_first_records(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Return the first valid record per file, fund and date, with its validation ``outcome``."""
    known_funds = warehouse.funds.read().select(FUND, F.lit(True).alias("known"))
    existing_keys = read_facts_for_months(warehouse, parse_daily_keys(raw_df)).select(
        FUND, REPORT_DATE, F.lit(True).alias("stored")
    )
    flagged = parse_measures(
        deduplicate_daily(raw_df, ROW_ID)
        .where("is_valid")
        .transform(lookup_join, known_funds.distinct(), [FUND], "left")
        .transform(lookup_join, existing_keys.distinct(), [FUND, REPORT_DATE], "left")
    )
    outcome = (
        F.when(F.col("known").isNull(), "unknown_fund")
        .when(F.col("stored"), "already_stored")
        .when(~fits_types(flagged, FACT.schema), "overflow")
        .otherwise("loaded")
    )
    return flagged.select(
        ROW_ID, FUND, REPORT_DATE, *MEASURES, outcome.alias("outcome")
    )


def _get_rejected_rows(raw_df: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the rejected raw rows unchanged, with the rejection reason in ``outcome``."""
    outcome = (
        F.when(F.col("outcome").isNotNull(), F.col("outcome"))
        .when(F.col(FUND).isNull(), "bad_key")
        .when(F.col(REPORT_DATE).isNull(), "bad_date")
        .otherwise("duplicate")
    )
    with_outcome = raw_df.join(validated.select(ROW_ID, "outcome"), ROW_ID, "left")
    rejected = with_outcome.where(~F.col("outcome").eqNullSafe("loaded"))
    parsed = parse_daily_keys(rejected.withColumn("as_read", F.struct(*raw_df.columns)))
    return parsed.select("as_read.*", outcome.alias("outcome"))


def _read_quarantined_rows(quarantine: Table, delivery: str) -> DataFrame:
    return (
        quarantine.read().where(F.col("delivery") == delivery).select(ROW_ID, "outcome")
    )
