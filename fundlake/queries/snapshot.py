"""A read-only snapshot with one Parquet table per pipeline stage, and scratch copies of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.plans.ingest import ingest
from fundlake.plans.lake import Lake
from fundlake.plans.warehouse import Warehouse
from fundlake.schemas import (
    ATTRIBUTES,
    REPORT_DATE,
    DIM_DATE,
    DIM_FUND,
    EXTRACT_DATE,
    FACT,
    FILE_NAME,
    REPORTED_MEASURES,
    FUND,
    NET_FLOW,
    ROW_ID,
    STAR_SCHEMA,
)
from fundlake.session import scratch_folder
from fundlake.sources import archives, storage
from fundlake.sources.table import Table


def _build_columns_ddl(names: tuple[str, ...], data_type: str = "string") -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_REGISTRY = _build_columns_ddl((FUND, *ATTRIBUTES))
_DAILY_TEXT = _build_columns_ddl(
    ("tp_fundo", FUND, "id_subclasse", REPORT_DATE, *REPORTED_MEASURES)
)
_DAILY_NUMBERS = f"{_build_columns_ddl(REPORTED_MEASURES, 'decimal(30,12)')}, {NET_FLOW} decimal(31,12)"

SCHEMAS: dict[str, StructType | str] = {
    "landed_files": f"{FILE_NAME} string, landed_at timestamp_ntz, file_bytes binary",
    "cad_fi_raw": f"{ROW_ID} long, {_REGISTRY}, sit string, observacao string",
    "inf_diario_raw": f"{ROW_ID} long, {FILE_NAME} string, landed_at timestamp_ntz, {_DAILY_TEXT}",
    "cad_fi_extracts": f"{FUND} string, {EXTRACT_DATE} date, {_build_columns_ddl(ATTRIBUTES)}",
    "lake_cad_fi": _REGISTRY,
    "lake_inf_diario": f"{FUND} string, {REPORT_DATE} date, {_DAILY_NUMBERS}, {FILE_NAME} string",
    **{spec.name: spec.schema for spec in STAR_SCHEMA},
}


class Snapshot:
    """Reader for the tables in :data:`SCHEMAS`, each stored as ``<name>.parquet`` in ``data_dir``.

    For queries that only read the three star schema tables, ``data_dir`` can also be a warehouse.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        """Return a table's Parquet path."""
        return storage.join(self.data_dir, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if not storage.exists(self.spark, self.path(name)):
            return Table(self.spark, storage.join(self.data_dir, name)).read()
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @property
    def raw_registry(self) -> DataFrame:
        """Raw registry records as strings, with ``row_id`` assigned in read order."""
        return self.read("cad_fi_raw")

    @property
    def raw_daily(self) -> DataFrame:
        """Raw daily records as strings, with ``row_id``, file name and arrival timestamp."""
        return self.read("inf_diario_raw")

    @property
    def extracts(self) -> DataFrame:
        """Cleaned historical registry extracts."""
        return self.read("cad_fi_extracts")

    @property
    def lake_registry(self) -> DataFrame:
        """The cleaned registry staged for loading."""
        return self.read("lake_cad_fi")

    @property
    def lake_daily(self) -> DataFrame:
        """The cleaned daily reports staged for loading."""
        return self.read("lake_inf_diario")

    @property
    def lake(self) -> Lake:
        """The paths of the two lake tables staged for loading."""
        return Lake(self.path("lake_cad_fi"), self.path("lake_inf_diario"))

    @property
    def funds(self) -> DataFrame:
        """The fund dimension, including all versions."""
        return self.read(DIM_FUND.name)

    @property
    def calendar(self) -> DataFrame:
        """The date dimension."""
        return self.read(DIM_DATE.name)

    @property
    def facts(self) -> DataFrame:
        """The daily report fact table."""
        return self.read(FACT.name)

    def warehouse(self) -> Warehouse:
        """Create a scratch warehouse seeded with the snapshot's tables, without copying files."""
        warehouse = Warehouse(self.spark, scratch_folder(self.spark, "warehouse"))
        for table in warehouse.tables:
            table.create(table.spec.schema, adopt=self.path(table.spec.name))
        return warehouse

    def landing(self) -> tuple[str, DataFrame]:
        """Restore the downloads to a landing folder and return its path and the arrival log."""
        landing_dir = scratch_folder(self.spark, "landing")
        landed_files = self.read("landed_files")
        archives.write_files(landed_files, landing_dir, FILE_NAME, "file_bytes")
        return landing_dir, landed_files.select(
            F.col(FILE_NAME).alias("source_name"), "landed_at"
        )

    def raw_folder(self) -> str:
        """Ingest the downloads into a scratch raw folder and return its path."""
        (landing_dir, arrivals), raw_dir = self.landing(), scratch_folder(
            self.spark, "raw"
        )
        ingest(self.spark, landing_dir, raw_dir, arrivals)
        return raw_dir
