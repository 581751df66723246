"""Fault injection: interrupt a load at its two riskiest points and recover from persisted state.

Run it against a test warehouse to verify that loads are safe to restart on a given storage system.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.plans.lake import Lake
from fundlake.plans.load import load_funds, load_warehouse
from fundlake.plans.warehouse import Warehouse, WarehouseTable
from fundlake.schemas import REPORT_DATE
from fundlake.sources.parquet import read_parquet

log = logging.getLogger(__name__)


class _SimulatedFailure(Exception):
    """Raised to simulate a job crash."""


class _FailingFactTable(WarehouseTable):
    """A fact table that fails after writing only the first half of each month."""

    def write_files(self, df: DataFrame, spread: bool) -> str:
        super().write_files(df.where(F.dayofmonth(REPORT_DATE) <= 15), spread)
        raise _SimulatedFailure(self.spec.name)


def load_with_injected_failures(
    spark: SparkSession, lake: Lake, root: str, as_of: date
) -> Warehouse:
    """Load the warehouse at ``root`` in three attempts that share only persisted state.

    The first stops after loading funds, the second fails during the fact append, and the third
    completes.
    """
    load_funds(
        Warehouse(spark, root).create(), read_parquet(spark, lake.registry), as_of
    )

    failing_warehouse = Warehouse(spark, root)
    facts = failing_warehouse.facts
    layout = facts.partition_by, facts.cluster_by, facts.within
    failing_warehouse.facts = _FailingFactTable(spark, root, facts.spec, *layout)
    try:
        load_warehouse(lake, failing_warehouse, as_of)
    except _SimulatedFailure as error:
        log.info("stopped the load while it was writing %s", error)

    warehouse = Warehouse(spark, root)
    load_warehouse(lake, warehouse, as_of)
    return warehouse
