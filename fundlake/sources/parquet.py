"""Read and write lake tables as plain Parquet folders that any tool can read."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundlake.sources import storage
from fundlake.sources.table import Table

# Name prefixes of the data, marker and checksum files that Spark writes.
_TABLE_FILE_PREFIXES = ("part-", "_", ".part-", "._")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, or the current version of a :class:`Table`."""
    table = Table(spark, path)
    if not storage.is_file(spark, path) and table.exists():
        return table.read()
    return spark.read.parquet(storage.escape_glob(table.path))


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` and return a DataFrame over the new files; see :func:`staged`."""
    with staged(rows, path) as (_, publish):
        publish()
    return _read_back(rows, path)


@contextmanager
def staged(
    rows: DataFrame, path: str
) -> Iterator[tuple[DataFrame, Callable[[], None]]]:
    """Stage ``rows`` next to ``path``, yielding the staged DataFrame and a function to publish it.

    A failed write or validation leaves the existing table unchanged. On publish, the existing table
    moves to a sibling ``_retired`` folder. If ``path`` holds anything other than a Parquet table,
    :class:`FileExistsError` is raised so that a mistyped path cannot replace unrelated data.
    """
    spark = rows.sparkSession
    parent, name = posixpath.split(storage.qualify_path(spark, path))
    target_exists = storage.exists(spark, path)
    if target_exists and not _contains_only_table_files(spark, path):
        raise FileExistsError(f"{path} already exists and is not a Parquet table")

    def publish() -> None:
        if target_exists:
            storage.move(
                spark, path, storage.join(storage.new_retired_data_path(parent), name)
            )
        storage.move(spark, staging_path, path)

    with storage.temporary_folder(spark, parent) as staging_folder:
        rows.write.parquet(staging_path := storage.join(staging_folder, name))
        yield _read_back(rows, staging_path), publish


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(storage.escape_glob(path))


def _contains_only_table_files(spark: SparkSession, path: str) -> bool:
    if storage.is_file(spark, path):
        return path.endswith(".parquet")
    return all(
        name.startswith(_TABLE_FILE_PREFIXES)
        for name in storage.list_names(spark, path)
    )
