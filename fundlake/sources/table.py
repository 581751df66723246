"""Parquet tables with atomic writes.

Spark writes each batch of rows into a new folder, and a small marker file then commits it. Readers
see only committed batches, so an interrupted write leaves the table unchanged. Files are never
deleted, and each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.operators.columns import union_all
from fundlake.sources import storage

_PARTITION_COLUMN = "part"

Metadata = Mapping[str, Any]


class Table:
    """A Parquet table with a commit log, stored under ``path``.

    ``partition_by`` is a non-null expression; rows are stored, read and overwritten by its value.
    ``within(values)`` optionally builds an equivalent partition filter that can be pushed down to
    Parquet statistics. Within a partition, files cover ranges of the ``sort_by`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        sort_by: Sequence[str] = (),
        within: Callable[[Collection[str]], Column] | None = None,
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.partition_by = partition_by
        self.sort_by = tuple(sort_by)
        self.within = within or (lambda values: partition_by.isin(list(values)))
        self._markers: list[dict] = []

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._committed())

    def create(self, schema: StructType, adopt: str | None = None) -> Table:
        """Create the table if it does not exist.

        It starts empty, or with the existing Parquet data at ``adopt``. That data is referenced in
        place and is never copied or modified.
        """
        if not self.exists():
            self._commit(
                schema, adopted=adopt and storage.qualify_path(self.spark, adopt)
            )
        return self

    def note(self, key: str, default: Any = None) -> Any:
        """Return the latest commit metadata value for ``key``, such as a writer's progress."""
        metadata_history = (marker["notes"] for marker in reversed(self._committed()))
        return next(
            (metadata[key] for metadata in metadata_history if key in metadata), default
        )

    def annotate(self, notes: Metadata) -> None:
        """Write ``notes`` in a metadata-only commit, unless the stored values already match."""
        if any(self.note(key) != value for key, value in notes.items()):
            self._commit(self._schema(), notes=notes)

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partition values."""
        schema = self._schema()
        requested = None if partitions is None else set(map(str, partitions))
        folders = []
        overwritten = set()
        adopted_path = None
        for marker in reversed(self._markers):
            partition_dirs = marker["parts"]
            active = (
                partition_dirs.keys()
                if requested is None
                else partition_dirs.keys() & requested
            ) - overwritten
            if active == partition_dirs.keys() and marker["folder"]:
                folders.append(marker["folder"])
            else:
                folders += [
                    f"{marker['folder']}/{partition_dirs[value]}"
                    for value in sorted(active)
                ]
            if marker["replaces"] is None:
                break
            overwritten = overwritten.union(marker["replaces"])
            adopted_path = marker.get("adopted")
        if not adopted_path:
            return self._scan(schema, folders)

        adopted_df = self.spark.read.schema(schema).parquet(
            storage.escape_glob(adopted_path)
        )
        if requested is not None:
            adopted_df = adopted_df.where(self.within(requested - overwritten))
        elif overwritten:
            adopted_df = adopted_df.where(~self.within(overwritten))
        return (
            union_all([adopted_df, self._scan(schema, folders)])
            if folders
            else adopted_df
        )

    def partitions_of(self, rows: DataFrame) -> list[Any]:
        """Return the distinct partition values of ``rows``."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def append(
        self, rows: DataFrame, notes: Metadata | None = None, spread: bool = True
    ) -> DataFrame:
        """Append ``rows`` and return a DataFrame over the new files.

        Columns are matched by name, and missing columns are null. Pass ``spread=False`` to skip
        repartitioning when the rows are already partitioned for writing.
        """
        return self._write(rows, [], notes, spread)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[Any] | None = None,
        notes: Metadata | None = None,
        spread: bool = True,
    ) -> DataFrame:
        """Overwrite the whole table or the given partitions; otherwise like :meth:`append`.

        ``rows`` may be derived from the table itself. Files in other partitions are untouched.
        """
        replaces = None if partitions is None else sorted(map(str, partitions))
        return self._write(rows, replaces, notes, spread)

    def write_files(self, rows: DataFrame, spread: bool) -> str:
        """Stage ``rows`` in a new, uncommitted folder and return its path relative to the table."""
        partition_cols = [] if self.partition_by is None else [_PARTITION_COLUMN]
        if partition_cols:
            rows = rows.withColumn(_PARTITION_COLUMN, self.partition_by)
        if spread and self.sort_by:
            rows = rows.repartitionByRange(*partition_cols, *self.sort_by)
        elif spread and partition_cols:
            rows = rows.hint("rebalance", _PARTITION_COLUMN)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.sort_by)
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_cols).parquet(storage.join(self.path, folder))
        return folder

    def _write(
        self,
        rows: DataFrame,
        replaces: list[str] | None,
        notes: Metadata | None,
        spread: bool,
    ) -> DataFrame:
        schema = self._schema() if self.exists() else rows.schema
        folder = self.write_files(_conform_to_schema(rows, schema), spread)
        dir_names = storage.list_names(
            self.spark, storage.join(self.path, folder), f"{_PARTITION_COLUMN}=*"
        )
        partition_dirs = {
            unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")): name
            for name in dir_names
        }
        self._commit(
            schema,
            folder=folder,
            parts=partition_dirs,
            replaces=replaces,
            notes=notes or {},
        )
        return self._scan(schema, [folder])

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return _conform_to_schema(self.spark.range(0).select(), schema).limit(0)
        paths = (
            storage.escape_glob(storage.join(self.path, folder)) for folder in folders
        )
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return StructType.fromJson(self._markers[0]["schema"])

    def _commit(self, schema: StructType, **marker_fields: Any) -> None:
        """Write the next commit marker.

        It records the batch's ``folder``, its partition folders (``parts``) and the partitions it
        ``replaces`` (None for a full overwrite). The first marker also stores the table schema.
        """
        marker = {
            "folder": None,
            "parts": {},
            "replaces": [],
            "notes": {},
        } | marker_fields
        if not self.exists():
            marker["schema"] = schema.jsonValue()
        storage.create_text_file_atomically(
            self.spark, self._next_marker(), json.dumps(marker)
        )

    def _committed(self) -> list[dict]:
        while storage.exists(self.spark, path := self._next_marker()):
            self._markers.append(json.loads(storage.read_text(self.spark, path)))
        return self._markers

    def _next_marker(self) -> str:
        return storage.join(self.path, "_committed", f"{len(self._markers):09d}.json")


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in rows.schema}
    casts = {
        field.name: (
            rows[field.name] if field.name in source_types else F.lit(None)
        ).cast(target_type)
        for field in schema
        if source_types.get(field.name) != (target_type := field.dataType)
    }
    return (rows.withColumns(casts) if casts else rows).select(*schema.names)
