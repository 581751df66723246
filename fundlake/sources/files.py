"""List and stream landing and raw files on shared storage, from the driver or inside tasks.

Python tasks cannot use Spark's file systems, so this module uses PyArrow. It expects fully
qualified URIs, as returned by :func:`fundlake.sources.storage.qualify_path`.
"""

from __future__ import annotations

import errno
import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20
BYTES_PER_TASK = 32 << 20

_READ_AHEAD_BYTES = 1 << 20
_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_entries(folder: str, pattern: str = "*") -> list[fs.FileInfo]:
    """List the files and folders directly in ``folder`` that match ``pattern``, sorted by name.

    Returns an empty list if ``folder`` does not exist.
    """
    filesystem, path = _resolve_filesystem(folder)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    matching = (entry for entry in entries if fnmatchcase(entry.base_name, pattern))
    return sorted(matching, key=lambda entry: entry.base_name)


def get_file_size(uri: str) -> int | None:
    """Return the file size in bytes, or None if the file does not exist."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).size


def open_file(uri: str) -> BinaryIO:
    """Open a file for reading as a buffered, seekable binary stream."""
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(
        _SeekableArrowFile(filesystem.open_input_file(path)), _READ_AHEAD_BYTES
    )


@contextmanager
def create_file(uri: str, drafts: str) -> Iterator[BinaryIO]:
    """Open a staging file for writing and move it to ``uri`` once it is complete.

    ``drafts`` is the staging folder and must be on the same file system. The caller is responsible
    for deleting it, which also cleans up partial files from lost or failed tasks.
    """
    filesystem, path = _resolve_filesystem(uri)
    _, staging_path = _resolve_filesystem(f"{drafts}/{uuid.uuid4().hex}")
    with filesystem.open_output_stream(staging_path) as stream:
        yield stream
    filesystem.create_dir(posixpath.dirname(path))
    filesystem.move(staging_path, path)


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the number of tasks needed to process ``n_bytes``.

    Targets ``BYTES_PER_TASK`` per task. Small inputs get one task per MiB, up to the default
    parallelism.
    """
    min_tasks = min(spark.sparkContext.defaultParallelism, n_bytes >> 20)
    return max(1, min_tasks, n_bytes // BYTES_PER_TASK)


def add_columns(
    df: DataFrame,
    map_partition: Callable[[Iterator[dict]], Iterator[dict]],
    columns_ddl: str,
) -> DataFrame:
    """Apply ``map_partition`` to file metadata rows, adding the columns in ``columns_ddl``.

    Output rows are emitted in Arrow batches of bounded size.
    """
    schema = StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_array(values: list, data_type: pa.DataType) -> pa.Array:
        if not values or not isinstance(values[0], pa.Array):
            return pa.array(values, data_type)
        offsets = list(accumulate(map(len, values), initial=0))
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(values))

    def to_record_batch(rows: list[dict]) -> pa.RecordBatch:
        arrays = [
            to_arrow_array([row.get(f.name) for row in rows], f.type)
            for f in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, n_bytes = [], 0
        for row in map_partition(row for batch in batches for row in batch.to_pylist()):
            buffered_rows.append(row)
            n_bytes += sum(getattr(value, "nbytes", 100) for value in row.values())
            if n_bytes >= CHUNK_BYTES:
                yield to_record_batch(buffered_rows)
                buffered_rows, n_bytes = [], 0
        yield to_record_batch(buffered_rows)

    return df.mapInArrow(map_batches, schema)


class _SeekableArrowFile(io.RawIOBase):
    """Arrow file wrapper that handles out-of-range seeks like a local file, as ZIP readers need."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        self.size = source.size()
        self.position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self.position, self.size)[whence]
        if position < 0:
            raise OSError(errno.EINVAL, "cannot seek before the start of a file")
        self.position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self.size - self.position)
        data = (
            self.source.read_at(bytes_to_read, self.position)
            if bytes_to_read > 0
            else b""
        )
        buffer[: len(data)] = data
        self.position += len(data)
        return len(data)

    def close(self) -> None:
        self.source.close()
        super().close()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    uri_match = _URI.fullmatch(uri)
    scheme, authority, path = uri_match.groups("") if uri_match else ("file", "", uri)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}"
    filesystem, root = fs.FileSystem.from_uri(base_uri)
    return filesystem, root.rstrip("/") + path
