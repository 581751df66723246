"""Materialize the two standard reports as tables and refresh them incrementally.

The cost of a refresh scales with the size of the change. New facts are detected with an id
watermark, and jobs that correct stored rows log the affected funds and dates. Only those funds are
recomputed, starting at the month of their earliest change. A monthly summary per fund provides the
running peak and determines the lookback, so older facts are not scanned. Each report is partitioned
by month and fund bucket. Partitions containing a change are rewritten; later partitions are
rewritten only if their recomputed rows differ.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.dates import in_months, month_start
from fundlake.operators.columns import default_columns, union_all
from fundlake.operators.joins import get_latest_current_versions
from fundlake.plans import reports
from fundlake.plans.warehouse import ONLY_NAME, Warehouse
from fundlake.schemas import (
    REPORT_DATE,
    FUND,
    FUND_NAME,
    NET_FLOW,
    SHARE_PRICE,
    REPORT_ID,
    VERSION_ID,
)
from fundlake.session import materialize, meanwhile
from fundlake.settings import REPORT_BUCKETS
from fundlake.sources import storage
from fundlake.sources.table import Metadata, Table

# All facts, as either a DataFrame or a month-partitioned table that supports partition pruning.
FactSource = DataFrame | Table

_COVERED_ID = "covered_id"
_COVERED_CORRECTIONS = "covered_corrections"
_BUCKETS = "buckets"
_MONTH = "month"


class ReportTable(Table):
    """A report table at ``path``, with a companion ``summary`` table of its source facts.

    The summary holds the count and maximum of the share prices per fund and month.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.n_buckets = Table(spark, path).note(_BUCKETS, REPORT_BUCKETS.of(spark))
        bucket = F.pmod(F.xxhash64(FUND), F.lit(self.n_buckets))
        super().__init__(
            spark, path, F.concat_ws("_", month_start(REPORT_DATE), bucket)
        )
        self.summary = Table(spark, storage.join(path, "summary"), F.col(_MONTH))


def refresh_reports(
    warehouse: Warehouse, folder: str | None = None
) -> dict[str, DataFrame]:
    """Refresh the ``returns`` and ``drawdowns`` tables in ``folder`` (default: the warehouse root).

    The refreshes run concurrently so that their small jobs do not leave the cluster idle.
    """
    spark, folder = warehouse.spark, folder or warehouse.root

    def refresh_table(
        name: str, refresh_fn: Callable[[ReportTable, Warehouse], DataFrame]
    ) -> DataFrame:
        # Table instances cache the commit markers they have read, so each thread needs its own.
        thread_warehouse = Warehouse(spark, warehouse.root)
        return refresh_fn(
            ReportTable(spark, storage.join(folder, name)), thread_warehouse
        )

    with meanwhile(
        spark, lambda: refresh_table("drawdowns", follow_drawdowns)
    ) as wait_for_drawdowns:
        return {
            "returns": refresh_table("returns", follow_returns),
            "drawdowns": wait_for_drawdowns(),
        }


def follow_returns(report: ReportTable, warehouse: Warehouse) -> DataFrame:
    """Create the returns report, or refresh it with the warehouse's new facts and corrections."""
    corrected, notes = _get_pending_corrections(report, warehouse)
    funds, renamed = warehouse.funds.read(), None
    if corrected is not None:
        corrections = default_columns(corrected, {ONLY_NAME: F.lit(False)})
        corrected = corrections.where(~F.col(ONLY_NAME))
        renamed = corrections.where(ONLY_NAME)
    return refresh_returns(
        report, warehouse.facts, funds, corrected, notes, renamed=renamed
    )


def follow_drawdowns(report: ReportTable, warehouse: Warehouse) -> DataFrame:
    """Create the drawdown report, or refresh it with the warehouse's new and corrected facts."""
    corrected, notes = _get_pending_corrections(report, warehouse)
    dated_corrections = None if corrected is None else corrected.dropna()
    return refresh_drawdowns(report, warehouse.facts, dated_corrections, notes)


def refresh_returns(
    report: ReportTable,
    facts: FactSource,
    funds: DataFrame,
    corrected: DataFrame | None = None,
    notes: Metadata | None = None,
    new: DataFrame | None = None,
    renamed: DataFrame | None = None,
) -> DataFrame:
    """Create or incrementally refresh the returns report, and return the full report.

    ``corrected`` holds the funds and dates of restated or deleted facts. A null date means all
    dates of that fund, e.g. after a version change. Pass the ``new`` facts, if available, to avoid
    scanning for them. ``renamed`` funds have exactly one current version before and after the
    change, so their stored rows only need the name updated.
    """

    def compute(df: DataFrame) -> DataFrame:
        return reports.returns_rows(df, funds)

    names = None
    if renamed is not None:
        names = get_latest_current_versions(
            funds.join(renamed, FUND, "left_semi"), FUND, VERSION_ID
        )
    # Each non-null price yields a row for the next fact, so this lookback fills the moving average.
    _refresh(
        report,
        facts,
        compute,
        reports.MOVING_AVERAGE_ROWS,
        corrected,
        notes or {},
        new,
        names,
    )
    return report.read().select(*reports.RETURNS_COLUMNS)


def refresh_drawdowns(
    report: ReportTable,
    facts: FactSource,
    corrected: DataFrame | None = None,
    notes: Metadata | None = None,
) -> DataFrame:
    """Create or refresh the drawdown report, like :func:`refresh_returns`. Rows are unordered."""

    def compute(df: DataFrame) -> DataFrame:
        return reports.with_drawdown(
            reports.compute_running_peaks(df, at_least="earlier_peak")
        )

    _refresh(report, facts, compute, 0, corrected, notes or {})
    return report.read().select(*reports.DRAWDOWN_COLUMNS)


def _refresh(
    report: ReportTable,
    facts: FactSource,
    compute: Callable[[DataFrame], DataFrame],
    lookback_rows: int,
    corrected: DataFrame | None,
    notes: Metadata,
    new: DataFrame | None = None,
    names: DataFrame | None = None,
) -> None:
    """Refresh ``report``. Only the last write commits progress; earlier steps are idempotent."""
    watermark = report.note(_COVERED_ID)
    if watermark is None:
        all_facts = _read_facts(facts)
        max_id = (
            report.summary.replace(_summarize_by_month(all_facts))
            .agg(F.max("newest"))
            .first()[0]
        )
        report_df = compute(all_facts.withColumn("earlier_peak", F.col(SHARE_PRICE)))
        report.replace(
            report_df, notes={**notes, _COVERED_ID: max_id, _BUCKETS: report.n_buckets}
        )
        return

    changes = [
        (_read_facts(facts) if new is None else new).where(F.col(REPORT_ID) > watermark)
    ]
    changes += [] if corrected is None else [corrected.select(FUND, REPORT_DATE)]
    changed_months = union_all(changes).groupBy(
        FUND, month_start(REPORT_DATE).alias(_MONTH)
    )
    changed_months = materialize(
        changed_months.agg(F.max(REPORT_ID).alias("newest")), "changed-months"
    )
    max_id_by_month = dict(
        changed_months.groupBy(_MONTH).agg(F.max("newest")).collect()
    )
    notes = {
        **notes,
        _COVERED_ID: max([watermark, *filter(None, max_id_by_month.values())]),
    }
    if not max_id_by_month and names is None:
        report.annotate(notes)
        return
    if months := max_id_by_month.keys() - {None}:
        report.summary.replace(_summarize_by_month(_read_facts(facts, months)), months)

    summary = report.summary.read()
    fund_months = _get_months_to_read(summary, changed_months, lookback_rows)
    if names is not None:
        name_updates = summary.join(names, FUND).select(
            FUND, _MONTH, F.col(FUND_NAME).alias("new_name")
        )
        fund_months = union_all(
            [fund_months, name_updates.withColumn("is_changed", F.lit(True))]
        )
    _recompute_stale_months(
        report, facts, compute, materialize(fund_months, "spans"), notes
    )


def _recompute_stale_months(
    report: ReportTable,
    facts: FactSource,
    compute: Callable[[DataFrame], DataFrame],
    fund_months: DataFrame,
    notes: Metadata,
) -> None:
    """Recompute the stale months in ``fund_months`` and apply any ``new_name`` to the other rows.

    Each fund's range extends to its latest month, so facts and stored rows only need to join to one
    row of lower bounds per fund.
    """
    is_stale = F.col("is_stale")
    is_changed = F.col("is_changed")
    month_to_read = F.when(is_stale.isNotNull(), F.col(_MONTH))
    collect_exprs = month_to_read, *(
        F.when(flag, report.partition_by) for flag in (is_changed, is_stale)
    )
    collected = (
        fund_months.withColumn(REPORT_DATE, F.col(_MONTH))
        .agg(*map(F.collect_set, collect_exprs))
        .first()
    )
    months, changed_partitions, stale_partitions = map(set, collected)

    has_renames = "new_name" in fund_months.columns
    bounds = fund_months.groupBy(FUND).agg(
        F.min(month_to_read).alias("read_from"),
        F.min(F.when(is_stale, F.col(_MONTH))).alias("stale_from"),
        F.max("earlier_peak").alias("earlier_peak"),
        *([F.max("new_name").alias("new_name")] if has_renames else []),
    )
    bounds = materialize(bounds, "bounds")
    is_recomputed = F.coalesce(F.col(REPORT_DATE) >= F.col("stale_from"), F.lit(False))

    def filter_to_stale_range(df: DataFrame) -> DataFrame:
        return df.join(bounds, FUND).where(is_recomputed).select(*df.columns)

    recent_facts = _read_facts(facts, months)
    input_facts = recent_facts.join(bounds, FUND).where(
        F.col(REPORT_DATE) >= F.col("read_from")
    )
    input_facts = materialize(
        input_facts.select(*recent_facts.columns, "earlier_peak"), "needed"
    )
    recomputed = filter_to_stale_range(compute(input_facts))
    if partitions_to_diff := stale_partitions - changed_partitions:
        recomputed = materialize(recomputed, "fresh")
        existing = filter_to_stale_range(report.read(partitions_to_diff))
        changed_partitions.update(
            _differing(
                report, existing, recomputed.where(report.within(partitions_to_diff))
            )
        )
        recomputed = recomputed.where(report.within(changed_partitions))
    if not changed_partitions:
        report.annotate(notes)
        return

    retained = (
        report.read(changed_partitions).join(bounds, FUND, "left").where(~is_recomputed)
    )
    if has_renames:
        retained = retained.withColumn(FUND_NAME, F.coalesce("new_name", FUND_NAME))
    report.replace(
        retained.select(*recomputed.columns).unionByName(recomputed),
        changed_partitions,
        notes,
    )


def _read_facts(facts: FactSource, months: Collection[date] | None = None) -> DataFrame:
    if isinstance(facts, Table):
        facts = facts.read(months)
    elif months is not None:
        facts = facts.where(in_months(REPORT_DATE, months))
    return facts.select(REPORT_ID, FUND, REPORT_DATE, SHARE_PRICE, NET_FLOW)


def _summarize_by_month(facts: DataFrame) -> DataFrame:
    return facts.groupBy(FUND, month_start(REPORT_DATE).alias(_MONTH)).agg(
        F.count(SHARE_PRICE).alias("n_quotes"),
        F.max(SHARE_PRICE).alias("peak"),
        F.max(REPORT_ID).alias("newest"),
    )


def _get_months_to_read(
    summary: DataFrame, changed_months: DataFrame, lookback_rows: int
) -> DataFrame:
    """Return each changed fund's ``is_stale`` months, plus enough earlier months for the lookback.

    ``is_changed`` flags directly changed months, and ``earlier_peak`` is the fund's maximum share
    price before its stale months. The windows hold one row per month, regardless of fact volume.
    """
    change_flags = changed_months.select(FUND, _MONTH, F.lit(True).alias("is_changed"))
    months = (
        union_all([summary.join(changed_months, FUND, "left_semi"), change_flags])
        .repartition(FUND)
        .groupBy(FUND, _MONTH)
        .agg(*(F.max(name).alias(name) for name in ("n_quotes", "peak", "is_changed")))
    )
    fund_window = Window.partitionBy(FUND)
    later_months_window = fund_window.orderBy(F.desc(_MONTH)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_up_to_date = ~F.col("is_stale")
    is_changed = F.col("is_changed").isNotNull() | F.max(F.isnull(_MONTH)).over(
        fund_window
    )
    return (
        months.withColumn(
            "is_stale", F.count("is_changed").over(fund_window.orderBy(_MONTH)) > 0
        )
        .withColumn(
            "earlier_peak",
            F.max(F.when(is_up_to_date, F.col("peak"))).over(fund_window),
        )
        .withColumn("is_changed", is_changed)
        .withColumn(
            "n_nearer",
            F.sum(F.when(is_up_to_date, F.col("n_quotes"))).over(later_months_window),
        )
        .where(
            F.col(_MONTH).isNotNull()
            & (~is_up_to_date | (F.zeroifnull("n_nearer") < lookback_rows))
        )
        .select(FUND, _MONTH, "is_stale", "is_changed", "earlier_peak")
    )


def _differing(report: Table, old: DataFrame, new: DataFrame) -> list[str]:
    """Return the partitions whose checksums (sums of row hashes) differ in ``old`` and ``new``."""
    row_hash = F.xxhash64(*old.columns, *map(F.isnull, old.columns)).cast(
        "decimal(28,0)"
    )
    signed_hashes = (
        df.select(report.partition_by.alias("part"), (row_hash * sign).alias("digest"))
        for df, sign in ((old, -1), (new, 1))
    )
    checksum_diffs = (
        union_all(signed_hashes).groupBy("part").agg(F.sum("digest").alias("balance"))
    )
    return [row.part for row in checksum_diffs.where("balance != 0").collect()]


def _get_pending_corrections(
    report: Table, warehouse: Warehouse
) -> tuple[DataFrame | None, Metadata]:
    n_applied = report.note(_COVERED_CORRECTIONS, 0)
    n_logged = warehouse.n_corrections()
    pending = (
        warehouse.corrections.read(range(n_applied, n_logged))
        if n_logged > n_applied
        else None
    )
    return pending, {_COVERED_CORRECTIONS: n_logged}
