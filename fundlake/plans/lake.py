"""Locate the lake tables and publish cleaned data to them."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.columns import normalize_headers
from fundlake.operators.quality import profile_keys
from fundlake.schemas import FUND
from fundlake.session import create_local_dataframe
from fundlake.sources import storage
from fundlake.sources.parquet import read_parquet, write_parquet

log = logging.getLogger(__name__)

REGISTRY_TABLE = "cad_fi_processed.parquet"
DAILY_TABLE = "inf_diario_processed.parquet"
DEFAULT_PREFIX = "processed/funds"

_REPORT_SCHEMA = (
    "table_name string, destination string, ok boolean, n_rows long, n_funds long"
)


@dataclass(frozen=True)
class Lake:
    """Paths to the cleaned registry and daily tables."""

    registry: str
    daily: str

    @classmethod
    def at(cls, base_dir: str) -> Lake:
        """Return a lake with the default table names under ``base_dir``."""
        return cls(
            storage.join(base_dir, REGISTRY_TABLE), storage.join(base_dir, DAILY_TABLE)
        )


def publish(
    spark: SparkSession,
    processed_dir: str,
    lake_root: str,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Copy each ``*.parquet`` table in ``processed_dir`` to ``lake_root/prefix``.

    Existing tables are overwritten. Returns one row per table, with row and fund counts taken at
    the destination. A table that fails to publish has ``ok`` false and does not block the others.
    """
    results = []
    for name in storage.list_names(spark, processed_dir, "*.parquet"):
        destination = storage.join(lake_root, prefix, name)
        try:
            counts = _copy_table(spark, storage.join(processed_dir, name), destination)
        except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
            log.error("could not publish %s: %s", name, error)
            results.append((name, destination, False, None, None))
        else:
            results.append((name, destination, True, *counts))
    return create_local_dataframe(spark, results, _REPORT_SCHEMA)


def with_status(published_df: DataFrame) -> DataFrame:
    """Add a ``status`` column, 'published' or 'failed', to the report from :func:`publish`."""
    return published_df.withColumn(
        "status", F.when(F.col("ok"), "published").otherwise("failed")
    )


def _copy_table(
    spark: SparkSession, source: str, destination: str
) -> tuple[int, int | None]:
    if storage.qualify_path(spark, source) == storage.qualify_path(spark, destination):
        raise ValueError("the destination is the table itself")
    published_df = normalize_headers(
        write_parquet(read_parquet(spark, source), destination)
    )
    if FUND not in published_df.columns:
        return published_df.count(), None
    profile = profile_keys(published_df, FUND).first()
    return profile.n_rows, profile.n_keys
