"""Scan and extract ZIP archives and standalone files in a landing directory.

Only names and checksums pass through Spark. Tasks stream the bytes to and from shared storage one
member at a time, so large archives are processed in parallel and no file has to fit in memory.
"""

from __future__ import annotations

import errno
import hashlib
import lzma
import shutil
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC
from functools import cache, partial
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.session import create_local_dataframe, materialize, session_setting
from fundlake.sources import files, storage

ARCHIVE_SUFFIX = ".zip"

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# bzip2 raises OSError on corrupt data, so the message distinguishes it from a storage failure.
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"

MemberOpener = Callable[[], BinaryIO]


@dataclass(frozen=True)
class SourceMembers:
    """Landed archive members and standalone files, with the number of ``tasks`` to read them.

    ``rows`` holds each file's ``source_name``, ``raw_name``, ``path`` and ``entry``. ``entry`` is
    null for a standalone file.
    """

    rows: DataFrame
    tasks: int

    def where(self, condition: Column) -> SourceMembers:
        """Return the files whose rows match ``condition``."""
        return SourceMembers(self.rows.where(condition), self.tasks)

    def map(
        self, func: Callable[[dict, MemberOpener], Iterable[dict]], columns: str
    ) -> DataFrame:
        """Call ``func(row, open_member)`` per file, adding ``columns`` from each dict it yields."""

        def map_partition(rows: Iterator[dict]) -> Iterator[dict]:
            for path, source_rows in groupby(rows, key=lambda row: row["path"]):
                with _open_source(path) as open_entry:
                    for row in source_rows:
                        for result in func(row, partial(open_entry, row["entry"])):
                            yield row | result

        df = self.rows.repartition(self.tasks, "path", "entry")
        return files.add_columns(
            df.sortWithinPartitions("path", "entry"), map_partition, columns
        )


def list_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each file's ``source_name`` and ``landed_at`` (its modification time in UTC)."""
    listing = [
        (entry.base_name, entry.mtime.astimezone(UTC).replace(tzinfo=None))
        for entry in files.list_entries(storage.qualify_path(spark, landing_dir))
        if entry.is_file
    ]
    return create_local_dataframe(
        spark, listing, "source_name string, landed_at timestamp_ntz"
    )


def scan_landed_files(
    landed_df: DataFrame, landing_dir: str, few: bool = False
) -> tuple[SourceMembers, DataFrame]:
    """Read each landed ``source_name`` in full and return the valid members and corrupt archives.

    Valid members have the columns of ``landed_df`` plus ``n_bytes`` and ``sha256``. An archive that
    cannot be fully read contributes no members, and its ``source_name`` is reported as corrupt.
    Set ``few`` when ``landed_df`` covers a small subset of the directory, so that tasks look up the
    file sizes individually and the directory is not listed.
    """
    spark = landed_df.sparkSession
    source_dir = storage.qualify_path(spark, landing_dir)
    sources = landed_df.withColumn(
        "path", F.concat(F.lit(f"{source_dir}/"), "source_name")
    )
    if few:
        sizes_df = files.add_columns(
            sources.select("path"), _look_up_sizes, "size long"
        )
        n_tasks = files.estimate_task_count(
            spark, sizes_df.agg(F.sum("size")).first()[0] or 0
        )
    else:
        n_tasks = files.estimate_task_count(
            spark, sum(file.size or 0 for file in files.list_entries(source_dir))
        )
    members_df = files.add_columns(
        sources.repartition(n_tasks, "path"),
        _list_members,
        "entry int, raw_name string",
    )
    checksums_df = SourceMembers(members_df, n_tasks).map(
        _checksum_member, "n_bytes long, sha256 string"
    )

    # Each window partition is bounded by the number of entries in one archive's central directory.
    source_window = Window.partitionBy("source_name")
    first_bad_entry = F.min(F.when(F.col("sha256").isNull(), F.col("entry"))).over(
        source_window
    )
    flagged_df = materialize(
        checksums_df.withColumn("first_bad", first_bad_entry), "inventory"
    )
    valid_df = flagged_df.where(
        F.col("first_bad").isNull() & F.col("raw_name").isNotNull()
    )
    corrupt_df = flagged_df.where(F.col("first_bad") == F.col("entry")).select(
        "source_name"
    )
    return SourceMembers(valid_df.drop("first_bad"), n_tasks), corrupt_df


def extract(members: SourceMembers, output_dir: str, name: str = "raw_name") -> int:
    """Extract members from :func:`scan_landed_files` and return the number of files written.

    Files are written to ``output_dir`` and named by the ``name`` column. Existing files with
    identical content are skipped.
    """
    output_dir = storage.qualify_path(members.rows.sparkSession, output_dir)

    def write_member(row: dict, open_member: MemberOpener) -> Iterator[dict]:
        target = storage.join(output_dir, row[name])
        if files.get_file_size(target) == row["n_bytes"]:
            with files.open_file(target) as existing_file:
                if _hash_stream(existing_file)["sha256"] == row["sha256"]:
                    return
        with open_member() as source, files.create_file(target, staging_dir) as sink:
            shutil.copyfileobj(source, sink, files.CHUNK_BYTES)
        yield {"target": target}

    with storage.temporary_folder(members.rows.sparkSession, output_dir) as staging_dir:
        return members.map(write_member, "target string").count()


def write_files(df: DataFrame, output_dir: str, name: str, content_col: str) -> int:
    """Write each row's binary ``content_col`` to a file in ``output_dir`` and return the count."""
    spark = df.sparkSession
    output_dir = storage.qualify_path(spark, output_dir)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, data in zip(batch[name].to_pylist(), batch[content_col]):
                target = storage.join(output_dir, _sanitize_member_path(file_name))
                with files.create_file(target, staging_dir) as sink:
                    sink.write(data.as_buffer())
            yield batch.select([name])

    # Limit the batch size, or Spark would decode thousands of whole files into memory at once.
    batch_size_override = session_setting(
        spark, "spark.sql.parquet.columnarReaderBatchSize", 8
    )
    with batch_size_override, storage.temporary_folder(
        spark, output_dir
    ) as staging_dir:
        return (
            df.select(name, content_col)
            .mapInArrow(write_batches, f"{name} string")
            .count()
        )


def _look_up_sizes(sources: Iterator[dict]) -> Iterator[dict]:
    return (
        source | {"size": files.get_file_size(source["path"])} for source in sources
    )


def _list_members(sources: Iterator[dict]) -> Iterator[dict]:
    """Yield a row per file in each source. For duplicate names, only the last gets ``raw_name``."""
    for source in sources:
        if not source["path"].endswith(ARCHIVE_SUFFIX):
            yield source | {"raw_name": source["source_name"]}
            continue
        # If the central directory is unreadable, this unnamed placeholder fails the checksum step.
        names: dict[int, str] = {0: ""}
        with _suppress_corruption_errors(), files.open_file(source["path"]) as stream:
            entries = enumerate(zipfile.ZipFile(stream).infolist())
            names = {
                idx: _sanitize_member_path(info.filename)
                for idx, info in entries
                if not info.is_dir()
            }
        last_index = {name: idx for idx, name in names.items() if name}
        for idx, name in names.items():
            yield source | {
                "entry": idx,
                "raw_name": name if last_index.get(name) == idx else None,
            }


def _sanitize_member_path(name: str) -> str:
    """Remove empty, ``.`` and ``..`` segments from ``name`` to prevent path traversal."""
    return "/".join(part for part in name.split("/") if part not in ("", ".", ".."))


@contextmanager
def _open_source(path: str) -> Iterator[Callable[[int | None], BinaryIO]]:
    """Yield a function that opens a landed file's members, reading the central directory once."""
    with files.open_file(path) as stream:
        get_zip = cache(lambda: zipfile.ZipFile(stream))
        yield lambda entry: (
            stream if entry is None else get_zip().open(get_zip().infolist()[entry])
        )


@contextmanager
def _suppress_corruption_errors() -> Iterator[None]:
    """Suppress errors caused by corrupt archive data. Storage errors still fail the task."""
    try:
        yield
    except _CORRUPT_ARCHIVE_ERRORS:
        pass
    except OSError as error:
        if error.errno != errno.EINVAL and _BZIP2_CORRUPTION_MESSAGE not in str(error):
            raise


def _checksum_member(_: dict, open_member: MemberOpener) -> Iterator[dict]:
    checksum = {}
    with _suppress_corruption_errors(), open_member() as stream:
        checksum = _hash_stream(stream)
    yield checksum


def _hash_stream(stream: BinaryIO) -> dict:
    digest, n_bytes = hashlib.sha256(), 0
    while chunk := stream.read(files.CHUNK_BYTES):
        digest.update(chunk)
        n_bytes += len(chunk)
    return {"n_bytes": n_bytes, "sha256": digest.hexdigest()}
