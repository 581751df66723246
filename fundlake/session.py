"""Spark session setup and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundlake.sources import storage

SCRATCH_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and multi-stage jobs reuse more plans than the default 100-entry cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("fundlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run as threads in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory configured in ``spark.checkpoint.dir``."""
    parent = _temporary_folder.get() or _scratch_root(spark)
    return storage.join(parent, f"{label}-{uuid.uuid4().hex}")


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a temporary directory that is deleted on exit.

    DataFrames created inside the block must not be used after it exits.
    """
    with storage.temporary_folder(spark, _scratch_root(spark)) as temp_dir:
        token = _temporary_folder.set(temp_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(rows: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to Parquet in shared scratch storage and read it back to avoid recomputation.

    The result survives executor loss and gives Spark an accurate size for choosing a join strategy.
    """
    path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(storage.escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    config_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with session_setting(rows.sparkSession, config_key, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def meanwhile[T](
    spark: SparkSession, job: Callable[[], T]
) -> Iterator[Callable[[], T]]:
    """Run ``job`` in a background thread so that a small job does not leave the cluster idle.

    Yields a function that blocks until the result is ready. The job inherits the caller's job group
    and scratch directory. Exiting the block always waits for the job, and an exception from the job
    takes precedence over one from the block.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(copy_context().run), job)
        try:
            yield future.result
        finally:
            future.result()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session setting for the duration of the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of job metadata, such as a file listing, that needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SCRATCH_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fundlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return storage.join(root, "fundlake")
