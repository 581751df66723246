"""Path and small-file utilities that use Spark's Hadoop file systems and credentials.

Paths use the formats Spark accepts (``/data/x``, ``hdfs://host/x``, ``s3a://bucket/x``). Tasks
have no SparkSession and use :mod:`fundlake.sources.files` instead.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def join(folder: str, *names: str) -> str:
    """Join path parts with single slashes, skipping empty parts."""
    parts = [name.strip("/") for name in names]
    return "/".join([str(folder).rstrip("/"), *filter(None, parts)])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def scanned_file_name() -> Column:
    """Return the decoded name of each row's source file. Spark reports it percent-encoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that tasks resolve it as Spark does."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of the entries directly in ``folder`` that match ``pattern``."""
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, join(escape_glob(str(folder)), pattern)
    )
    return [status.getPath().getName() for status in filesystem.globStatus(hadoop_path)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within its file system. ``target`` must not already exist."""
    (filesystem, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(dst_path.getParent())
    if filesystem.exists(dst_path) or not filesystem.rename(src_path, dst_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file by writing a temporary file and renaming it to ``path``."""
    temp_path = join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def new_retired_data_path(parent: str) -> str:
    """Return a unique, timestamped path under ``parent`` for retired data. No job deletes it."""
    return join(
        parent, "_retired", f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder in ``parent`` and delete only that folder on exit."""
    folder = join(parent, f"temporary-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
