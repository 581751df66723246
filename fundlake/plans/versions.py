"""Fund versions: a type 2 slowly changing dimension (SCD2) that tracks fund attribute history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.dates import date_literal
from fundlake.operators.columns import union_all
from fundlake.operators.joins import get_latest_current_versions
from fundlake.plans.load import to_dimension_attributes, mark_as_current
from fundlake.plans.warehouse import ONLY_NAME, Warehouse
from fundlake.schemas import ATTRIBUTES, EXTRACT_DATE, FUND, FUND_NAME, VERSION_ID
from fundlake.session import materialize

HISTORY_COLUMNS = (*ATTRIBUTES, "valid_from", "valid_to", "is_current")


def merge_versions(warehouse: Warehouse, registry: DataFrame, as_of: date) -> DataFrame:
    """Close the current versions of funds that changed in ``registry`` and open new versions.

    Funds without a current version get one, and funds missing from ``registry`` are unchanged.
    Versions are closed and opened in a single commit. Returns the full dimension with each row's
    ``action``: 'kept', 'closed' or 'opened'.
    """
    funds = warehouse.funds
    existing = funds.read()
    current = get_latest_current_versions(existing, FUND, VERSION_ID).select(
        FUND, F.struct(*ATTRIBUTES).alias("on_record")
    )
    joined = to_dimension_attributes(registry).join(current, FUND, "left")
    changed = joined.where(~F.struct(*ATTRIBUTES).eqNullSafe(F.col("on_record")))
    changed = materialize(changed.drop("on_record"), "changed-funds")

    max_id = funds.highest_id()
    flagged = existing.join(
        changed.select(FUND, F.lit(True).alias("changed")), FUND, "left"
    )
    should_close = F.col("is_current") & F.col("changed").isNotNull()
    if not changed.isEmpty():
        updated = flagged.withColumns(
            {
                "valid_to": F.when(should_close, as_of).otherwise(F.col("valid_to")),
                "is_current": F.col("is_current") & ~should_close,
            }
        )
        warehouse.announce_correction(_get_report_affecting_changes(changed, existing))
        new_versions, key_metadata = funds.number(
            mark_as_current(changed, as_of), max_id
        )
        funds.replace(
            union_all([updated, new_versions]), notes=key_metadata, spread=False
        )

    closed_versions = flagged.where(should_close).select(
        VERSION_ID, F.lit("closed").alias("action")
    )
    return label_actions(funds.read(), VERSION_ID, closed_versions, max_id, "opened")


def label_actions(
    df: DataFrame, key: str, updates: DataFrame, max_id: int, new_label: str
) -> DataFrame:
    """Add ``action``: ``new_label`` for keys above ``max_id``, else from ``updates``, else 'kept'."""
    action = F.coalesce(F.when(F.col(key) > max_id, new_label), "action", F.lit("kept"))
    return df.join(updates, key, "left").select(*df.columns, action.alias("action"))


def build_version_history(extracts: DataFrame) -> DataFrame:
    """Build numbered SCD2 versions, without gaps or overlaps, from dated registry extracts.

    A version starts when a fund's attributes differ from its previous extract. Absence from an
    extract does not close a version. ``n_extracts`` counts the extracts containing each version.
    """
    fund_window = Window.partitionBy(FUND).orderBy("valid_from")
    attributes = F.struct(*ATTRIBUTES)
    snapshots = (
        extracts.select(FUND, *ATTRIBUTES, F.col(EXTRACT_DATE).alias("valid_from"))
        .distinct()
        .withColumns(
            {
                "starts": ~attributes.eqNullSafe(F.lag(attributes).over(fund_window)),
                "sighting": F.row_number().over(fund_window),
                "n_sightings": F.count("*").over(Window.partitionBy(FUND)),
            }
        )
    )
    next_start = F.coalesce(
        F.lead("sighting").over(fund_window), F.col("n_sightings") + 1
    )
    versions = snapshots.where("starts").withColumns(
        {
            "version_no": F.row_number().over(fund_window),
            "valid_to": F.lead("valid_from").over(fund_window),
            "n_extracts": next_start - F.col("sighting"),
        }
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull()).select(
        FUND, "version_no", *HISTORY_COLUMNS, "n_extracts"
    )


def build_change_log(extracts: DataFrame) -> DataFrame:
    """Diff consecutive extracts, with a row per fund 'added' or 'removed' and attribute 'changed'."""
    # Safe to collect: there is one value per extract date, regardless of the number of funds.
    dates = sorted(row[0] for row in extracts.select(EXTRACT_DATE).distinct().collect())
    date_array = F.array(*map(date_literal, dates)).cast("array<date>")
    fund_window = Window.partitionBy(FUND).orderBy("run")
    extract_index = F.col("run")
    snapshots = (
        extracts.select(FUND, EXTRACT_DATE, *ATTRIBUTES)
        .distinct()
        .withColumn(
            "run", F.array_position(date_array, F.col(EXTRACT_DATE)).cast("int")
        )
        .withColumns(
            {
                "old": F.lag(F.struct(*ATTRIBUTES)).over(fund_window),
                "was_listed": F.lag(extract_index)
                .over(fund_window)
                .eqNullSafe(extract_index - 1),
                "stays_listed": F.lead(extract_index)
                .over(fund_window)
                .eqNullSafe(extract_index + 1),
            }
        )
    )

    def build_entry(
        condition, change_type: str, index=extract_index, attribute: str = ""
    ):
        null_string = F.lit(None).cast("string")
        fields = F.struct(
            F.try_element_at(date_array, index).alias(EXTRACT_DATE),
            F.col(FUND),
            F.lit(attribute).alias("attribute"),
            F.lit(change_type).alias("change_type"),
            (F.col("old")[attribute] if attribute else null_string).alias("old_value"),
            (F.col(attribute) if attribute else null_string).alias("new_value"),
        )
        return F.when(condition, fields)

    was_listed = F.col("was_listed")
    entries = [
        build_entry(~was_listed & (extract_index > 1), "added"),
        build_entry(
            ~F.col("stays_listed") & (extract_index < len(dates)),
            "removed",
            index=extract_index + 1,
        ),
        *(
            build_entry(
                was_listed & ~F.col(name).eqNullSafe(F.col("old")[name]),
                "changed",
                extract_index,
                name,
            )
            for name in ATTRIBUTES
        ),
    ]
    return snapshots.select(F.inline(F.array_compact(F.array(*entries))))


def _get_report_affecting_changes(changed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``changed`` funds whose report rows need refreshing.

    For a fund with exactly one current version, only the name in its report rows can change.
    """
    current = existing.where("is_current").groupBy(FUND)
    names = current.agg(
        (F.count("*") == 1).alias("is_single"), F.max(FUND_NAME).alias("old_name")
    )
    has_single_version = F.coalesce("is_single", F.lit(False))
    return (
        changed.join(names, FUND, "left")
        .where(~(has_single_version & F.col(FUND_NAME).eqNullSafe(F.col("old_name"))))
        .select(
            FUND, (has_single_version & F.col(FUND_NAME).isNotNull()).alias(ONLY_NAME)
        )
    )
