"""The warehouse: a star schema of fund versions, calendar days and daily reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.dates import in_months, month_start
from fundlake.operators.columns import default_columns
from fundlake.operators.constraints import TableSpec, check_constraints, conform_types
from fundlake.operators.ordering import add_surrogate_keys
from fundlake.schemas import REPORT_DATE, DIM_DATE, DIM_FUND, FACT, FUND
from fundlake.session import cached
from fundlake.sources import storage
from fundlake.sources.table import Metadata, Table

log = logging.getLogger(__name__)

ONLY_NAME = "only_name"

_HIGHEST_ID = "highest_id"
_CORRECTION = "correction"


@dataclass(frozen=True)
class LoadResult:
    """The result of an insert into a warehouse table.

    ``status`` is 'loaded', 'unchanged' (empty input) or 'refused' (see ``violations``).
    ``rows`` holds the inserted rows, read back from storage.
    """

    status: str
    rows: DataFrame
    n_rows: int = 0
    violations: Sequence[Row] = ()


class WarehouseTable(Table):
    """A table that enforces constraints, rounds to its schema and generates surrogate keys."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        partition_by: Column | None = None,
        cluster_by: Sequence[str] = (),
        within: Callable[[Collection[str]], Column] | None = None,
    ):
        sort_by = (*cluster_by, spec.primary_key)
        super().__init__(
            spark, storage.join(root, spec.name), partition_by, sort_by, within
        )
        self.spec = spec
        self.cluster_by = tuple(cluster_by)

    def insert(
        self,
        rows: DataFrame,
        tie_break: Sequence[str] = (),
        replacing: Sequence | None = None,
        notes: Metadata | None = None,
    ) -> LoadResult:
        """Insert ``rows`` atomically: a single constraint violation rejects the whole batch.

        Rows are appended, or overwrite the partitions in ``replacing``. If the primary key column
        is missing, keys are generated by :meth:`number`.
        """
        with cached(rows):
            checks = check_constraints(rows, self.spec, self.read()).collect()
            violations = [check for check in checks if check.n_violations]
            n_rows = checks[0].n_checked
            if violations:
                log.error("%s refused %d rows: %s", self.spec.name, n_rows, violations)
                return LoadResult("refused", self.no_rows(), violations=violations)
            if not n_rows:
                return LoadResult("unchanged", self.no_rows())
            conformed, notes = conform_types(rows, self.spec.schema), dict(notes or {})
            has_keys = self.spec.primary_key in rows.columns
            if not has_keys:
                conformed, key_metadata = self.number(
                    conformed, self.highest_id(), tie_break, n_rows
                )
                notes |= key_metadata
            if replacing is None:
                inserted = self.append(conformed, notes, spread=has_keys)
            else:
                inserted = self.replace(conformed, replacing, notes, spread=has_keys)
        log.info("%s took %d rows", self.spec.name, n_rows)
        return LoadResult("loaded", inserted, n_rows)

    def number(
        self,
        rows: DataFrame,
        last_id: int,
        tie_break: Sequence[str] = (),
        n_rows: int | None = None,
    ) -> tuple[DataFrame, Metadata]:
        """Assign surrogate keys starting after ``last_id``, in storage order, then by ``tie_break``.

        Returns the rows, already laid out for writing, and the metadata that reserves their keys.
        """
        partition_cols = [] if self.partition_by is None else [self.partition_by]
        order_cols = [*partition_cols, *self.cluster_by, *tie_break]
        with_keys = add_surrogate_keys(rows, self.spec.primary_key, order_cols, last_id)
        return with_keys, {
            _HIGHEST_ID: last_id + (with_keys.count() if n_rows is None else n_rows)
        }

    def highest_id(self) -> int:
        """Return the highest primary key allocated. No scan is needed after the first insert."""
        watermark = self.note(_HIGHEST_ID)
        return self._highest_in(self.read()) if watermark is None else watermark

    def append(
        self, rows: DataFrame, notes: Metadata | None = None, spread: bool = True
    ) -> DataFrame:
        """Append rows without validation, reserving any primary keys they already have."""
        notes = dict(notes or {})
        watermark = self.note(_HIGHEST_ID)
        if watermark is not None and _HIGHEST_ID not in notes:
            notes[_HIGHEST_ID] = max(watermark, self._highest_in(rows))
        return super().append(rows, notes, spread)

    def reserve_ids(self) -> None:
        """Persist the id watermark so that keys are never reused, even if their rows are deleted."""
        self.annotate({_HIGHEST_ID: self.highest_id()})

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.read().limit(0)

    def _highest_in(self, rows: DataFrame) -> int:
        return rows.agg(F.max(self.spec.primary_key)).first()[0] or 0


class Warehouse:
    """The fund dimension, date dimension and fact table stored under ``root``.

    Facts are partitioned by month and sorted by fund and date within each partition. In place of
    indexes, date lookups use partition pruning and fund lookups use Parquet min/max statistics.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.funds = WarehouseTable(spark, root, DIM_FUND, cluster_by=[FUND])
        self.calendar = WarehouseTable(spark, root, DIM_DATE)
        self.facts = WarehouseTable(
            spark,
            root,
            FACT,
            month_start(REPORT_DATE),
            [FUND, REPORT_DATE],
            within=partial(in_months, REPORT_DATE),
        )
        self.corrections = Table(
            spark, storage.join(root, "corrections"), F.col(_CORRECTION)
        )

    @property
    def tables(self) -> tuple[WarehouseTable, ...]:
        """The tables in load order."""
        return self.funds, self.calendar, self.facts

    def create(self) -> Warehouse:
        """Create the tables that do not exist yet."""
        for table in self.tables:
            table.create(table.spec.schema)
        return self

    def announce_correction(self, changed_keys: DataFrame) -> None:
        """Log to ``corrections`` the funds and months whose stored rows are about to change.

        A missing date means all dates of that fund, and ``only_name`` flags a fund whose single
        current version is only renamed. Reports read this log to refresh only the affected rows.
        It is written ahead of the change, since an extra entry after a failure only costs time.
        """
        correction_id = self.n_corrections()
        month = (
            month_start(REPORT_DATE)
            if REPORT_DATE in changed_keys.columns
            else F.lit(None).cast("date")
        )
        flagged = default_columns(changed_keys, {ONLY_NAME: F.lit(False)})
        entries = flagged.select(
            FUND,
            month.alias(REPORT_DATE),
            ONLY_NAME,
            F.lit(correction_id).alias(_CORRECTION),
        )
        self.corrections.append(
            entries.distinct(), {_CORRECTION: correction_id + 1}, spread=False
        )

    def n_corrections(self) -> int:
        """Return the number of logged corrections. Each is one partition, numbered from 0."""
        return self.corrections.note(_CORRECTION, 0)

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temp view with the table's name."""
        for table in self.tables:
            table.read().createOrReplaceTempView(table.spec.name)

    def side_table(self, name: str) -> Table:
        """Return an auxiliary table under the warehouse root, such as a quarantine or an archive."""
        return Table(self.spark, storage.join(self.root, name))

    def reports_of_fund(self, fund_key: str) -> DataFrame:
        """Return all facts for one fund."""
        return self.facts.read().where(F.col(FUND) == fund_key)

    def reports_of_day(self, day: date) -> DataFrame:
        """Return all facts for one date."""
        return self.facts.read([day.replace(day=1)]).where(F.col(REPORT_DATE) == day)
