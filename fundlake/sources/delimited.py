"""Read many delimited text files at once, resolving columns from each file's own header.

Spark's CSV reader binds fields by position, so files whose columns differ would swap values
silently. It also skips file names that start with ``_`` or ``.``, and cannot read inside archives.
Instead, tasks read byte ranges as blocks of lines tagged with their file's header, and Spark splits
the lines into fields. The query plan is the same regardless of the number of files and layouts.
"""

from __future__ import annotations

import copy
import csv
import math
from codecs import BOM_UTF8
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import accumulate, chain
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.text import null_if_token
from fundlake.operators.columns import MissingColumnsError
from fundlake.session import create_local_dataframe
from fundlake.settings import SLICE_BYTES
from fundlake.sources import archives, files, storage
from fundlake.sources.quoting import SEPARATOR, join_quoted_lines, split_fields

ENCODING = "ISO-8859-1"

BLOCK_BYTES = 1 << 20
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
OPEN_COST_BYTES = 32 << 10

# Output column -> candidate header names, in order of preference.
Layout = Mapping[str, Sequence[str]]

_BLOCK_SCHEMA = "header array<string>, n_before long, lines array<string>"
_HEADER_SCHEMA = "header array<string>, has_records boolean"


class DelimitedFiles:
    """Reader for the delimited files directly in ``folder`` whose names match ``pattern``.

    Lines end with LF or CRLF, and empty lines are skipped. With ``multiline``, quoted fields
    may contain line breaks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, pattern: str, multiline: bool = False
    ):
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        self.multiline = multiline
        entries = files.list_entries(self.folder, pattern)
        self.sizes = {entry.base_name: entry.size for entry in entries if entry.is_file}

    def __len__(self) -> int:
        return len(self.sizes)

    def only(self, names: Collection[str]) -> DelimitedFiles:
        """Return a copy of this reader restricted to the files in ``names``."""
        subset = copy.copy(self)
        selected_names = set(names)
        subset.sizes = {
            name: size for name, size in self.sizes.items() if name in selected_names
        }
        return subset

    def headers(self) -> DataFrame:
        """Return one row per file with ``file_name``, ``header`` and ``has_records``.

        Header names are trimmed and upper-cased. An empty file has an empty header.
        """
        folder = self.folder

        def read_headers(file_rows: Iterator[dict]) -> Iterator[dict]:
            for row in file_rows:
                with files.open_file(storage.join(folder, row["file_name"])) as stream:
                    yield row | _inspect_header(stream)

        files_df = create_local_dataframe(
            self.spark, zip(self.sizes), "file_name string"
        )
        n_tasks = files.estimate_task_count(self.spark, len(self) * OPEN_COST_BYTES)
        return files.add_columns(
            files_df.coalesce(n_tasks), read_headers, _HEADER_SCHEMA
        )

    def records(self) -> DataFrame:
        """Return one row per record with ``file_name``, ``header``, ``fields`` and ``position``.

        The position increases within each file. With ``multiline`` it is the 1-based record number.
        """
        return split_fields(
            self._texts(F.col("header")),
            _validate_headers_and_get_max_width(self.headers()),
        )

    def read(
        self,
        layout: Layout,
        required: Sequence[str] = (),
        fill: str | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the records as ``file_name``, ``position`` and the string columns of ``layout``.

        Null tokens and the missing fields of short records become ``fill``; columns absent from
        a file are null. A file without a ``required`` column raises :class:`MissingColumnsError`
        eagerly. A record with extra fields or an unclosed quote fails the job. If ``among`` is
        given, records are read only from the files in its ``file_name`` column.
        """
        max_width = _validate_headers_and_get_max_width(
            self.headers(), [layout[name] for name in required]
        )
        records_df = split_fields(
            self._texts(*_resolve_column_positions(layout), among=among), max_width
        )
        return _select_layout_columns(
            records_df, layout, ["file_name", "position"], fill
        )

    def shapes(self) -> DataFrame:
        """Return each file's ``header`` and record counts: ``n_records``, ``n_short``, ``n_long``.

        Short and long records have fewer and more fields than the header, respectively. A record
        with an unclosed quote counts as long.
        """
        widths_df = (
            self.records().groupBy("file_name", F.size("fields").alias("width")).count()
        )
        width_diff = F.col("width") - F.size("header")
        conditions = {
            "n_records": F.lit(True),
            "n_short": width_diff < 0,
            "n_long": width_diff > 0,
        }
        counts = [
            F.zeroifnull(F.sum(F.when(condition, F.col("count")))).alias(name)
            for name, condition in conditions.items()
        ]
        joined_df = self.headers().join(widths_df, "file_name", "left")
        return joined_df.groupBy("file_name", "header").agg(*counts)

    def _texts(self, *header_cols: Column, among: DataFrame | None = None) -> DataFrame:
        """Return each unparsed ``record`` with ``file_name``, ``position`` and ``header_cols``."""
        blocks_df = self._blocks(among)
        position = F.col("n_before") + F.col("offset")
        if not self.multiline:
            blocks_df = blocks_df.select("file_name", "n_before", "lines", *header_cols)
            return _explode_lines(blocks_df, "record").withColumn("position", position)
        lines_df = _explode_lines(blocks_df, "line").select(
            "file_name", position.alias("position"), "line"
        )
        slice_bytes = SLICE_BYTES.of(self.spark)
        has_large_file = max(self.sizes.values(), default=0) > slice_bytes
        return (
            join_quoted_lines(lines_df, slice_bytes if has_large_file else None)
            .where(F.col("record_no") > 0)
            .withColumnRenamed("record_no", "position")
            .join(self.headers().select("file_name", *header_cols), "file_name")
        )

    def _blocks(self, among: DataFrame | None) -> DataFrame:
        """Read the files as blocks of lines, balancing byte ranges across tasks.

        A line belongs to the range that contains its first byte.
        """
        folder, multiline = self.folder, self.multiline

        def read_splits(splits: Iterator[dict]) -> Iterator[dict]:
            for row in splits:
                with files.open_file(storage.join(folder, row["file_name"])) as stream:
                    header = _read_header(stream)
                    if multiline:
                        # Rewind: joining quoted lines needs the header as record 0.
                        stream.seek(0)
                        if stream.read(len(BOM_UTF8)) != BOM_UTF8:
                            stream.seek(0)
                    if row["start"] > stream.tell():
                        stream.seek(row["start"] - 1)
                        stream.readline()
                    for block in _read_line_blocks(
                        stream, row["start"], row["end"], multiline
                    ):
                        yield row | block | {"header": header}

        total_cost = sum(self.sizes.values()) + len(self) * OPEN_COST_BYTES
        n_tasks = files.estimate_task_count(self.spark, total_cost)
        split_bytes = min(1 + total_cost // n_tasks, SLICE_BYTES.of(self.spark))
        splits = [
            (name, start, min(start + split_bytes, size))
            for name, size in self.sizes.items()
            for start in range(0, size, split_bytes)
        ]
        cumulative_costs = accumulate(
            (end - start + OPEN_COST_BYTES for _, start, end in splits), initial=0
        )
        assignments = (
            (*split, cost * n_tasks // total_cost % n_tasks)
            for split, cost in zip(splits, cumulative_costs)
        )
        splits_df = create_local_dataframe(
            self.spark, assignments, "file_name string, start long, end long, task int"
        )
        if among is not None:
            splits_df = splits_df.join(among, "file_name", "left_semi")
        return files.add_columns(
            splits_df.repartitionById(n_tasks, "task"), read_splits, _BLOCK_SCHEMA
        )


def find_header_name(names: Sequence[str]) -> Column:
    """Return the first of ``names`` found in the ``header`` column, or null if none match."""
    return F.coalesce(
        *(F.when(F.array_contains("header", name), name) for name in names)
    )


def read_members(members: archives.SourceMembers, layout: Layout) -> DataFrame:
    """Read single-line records directly from archives, without extracting them to storage.

    The result has ``source_name``, ``raw_name``, ``record_no`` (1-based) and the string columns of
    ``layout``. Compressed members are not splittable, so each is decompressed by a single task. If
    any member is large, the line blocks are repartitioned so that parsing runs in parallel.
    """

    def read_member_header(
        _: dict, open_member: archives.MemberOpener
    ) -> Iterator[dict]:
        with open_member() as stream:
            yield _inspect_header(stream)

    def read_member_blocks(
        _: dict, open_member: archives.MemberOpener
    ) -> Iterator[dict]:
        with open_member() as stream:
            header = _read_header(stream)
            yield from (
                block | {"header": header} for block in _read_line_blocks(stream)
            )

    blocks_df = members.map(read_member_blocks, _BLOCK_SCHEMA)
    if not members.rows.where(
        F.col("n_bytes") > SLICE_BYTES.of(blocks_df.sparkSession)
    ).isEmpty():
        blocks_df = blocks_df.repartition("source_name", "raw_name", "n_before")
    resolved_df = blocks_df.select(
        "source_name",
        "raw_name",
        "n_before",
        "lines",
        *_resolve_column_positions(layout),
    )
    numbered_df = _explode_lines(resolved_df, "record").withColumn(
        "record_no", F.expr("n_before + offset + 1")
    )
    records_df = split_fields(
        numbered_df,
        _validate_headers_and_get_max_width(
            members.map(read_member_header, _HEADER_SCHEMA)
        ),
    )
    return _select_layout_columns(
        records_df, layout, ["source_name", "raw_name", "record_no"]
    )


def _explode_lines(blocks_df: DataFrame, name: str) -> DataFrame:
    return blocks_df.select("*", F.posexplode("lines").alias("offset", name)).drop(
        "lines"
    )


def _validate_headers_and_get_max_width(
    headers_df: DataFrame, required: Sequence[Sequence[str]] = ()
) -> int:
    """Return the maximum column count among files that have records.

    Raises :class:`MissingColumnsError` if a file has none of a required column's candidate names.
    """
    agg_exprs = [F.max(F.when(F.col("has_records"), F.size("header")))]
    if required:
        missing_exprs = (
            F.when(find_header_name(names).isNull(), names[0]) for names in required
        )
        missing = F.array_compact(F.array(*missing_exprs))
        agg_exprs.append(
            F.min(F.when(F.size(missing) > 0, F.struct("file_name", missing, "header")))
        )
    max_width, *invalid_files = headers_df.agg(*agg_exprs).first()
    for file_name, missing, header in filter(None, invalid_files):
        raise MissingColumnsError(missing, header, file_name)
    return max_width or 0


def _resolve_column_positions(layout: Layout) -> list[Column]:
    """Build the header's ``width`` and ``places``, the 1-based position of each layout column."""
    positions = [
        F.array_position("header", find_header_name(candidates)).cast("int").alias(name)
        for name, candidates in layout.items()
    ]
    return [F.size("header").alias("width"), F.struct(*positions).alias("places")]


def _select_layout_columns(
    records_df: DataFrame,
    layout: Layout,
    lineage_cols: Sequence[str],
    fill: str | None = None,
) -> DataFrame:
    """Validate field counts, then select ``lineage_cols`` and the columns of ``layout``."""

    def extract_field(name: str) -> Column:
        position = F.col(f"places.{name}")
        text = null_if_token(F.try_element_at("fields", position))
        return (
            text
            if fill is None
            else F.coalesce(text, F.when(position.isNotNull(), fill))
        )

    error_message = F.lit(
        "a record has an unclosed quote or more fields than its header:"
    )
    width_check = F.assert_true(
        F.size("fields") <= F.col("width"),
        F.concat_ws(" ", error_message, *lineage_cols),
    )
    validated_df = records_df.where(width_check.isNull())
    return validated_df.select(
        *lineage_cols, *(extract_field(name).alias(name) for name in layout)
    )


def _inspect_header(stream: BinaryIO) -> dict:
    return {"header": _read_header(stream), "has_records": bool(stream.read(1))}


def _read_header(stream: BinaryIO) -> list[str]:
    """Parse the first record as the header, leaving the stream at the start of the next line."""
    first_line = stream.readline().removeprefix(BOM_UTF8)
    lines = chain([first_line], iter(stream.readline, b""))
    decoded_lines = (line.decode(ENCODING).replace("\r", "") for line in lines)
    try:
        names = next(filter(None, csv.reader(decoded_lines, delimiter=SEPARATOR)), [])
    except csv.Error:
        return []
    return [name.strip().upper() for name in names]


def _read_line_blocks(
    stream: BinaryIO, n_before: int = 0, end: float = math.inf, keep_empty: bool = False
) -> Iterator[dict]:
    """Yield blocks of lines that start before byte offset ``end``, numbered from ``n_before``."""
    while (remaining := end - stream.tell()) > 0 and (
        data := stream.read(min(remaining, BLOCK_BYTES))
    ):
        data += b"" if data.endswith(b"\n") else stream.readline()
        lines = pc.split_pattern(data.decode(ENCODING).removesuffix("\n"), "\n").values
        if not keep_empty:
            lines = lines.filter(pc.invert(pc.is_in(lines, pa.array(["", "\r"]))))
        yield {"n_before": n_before, "lines": lines}
        n_before += len(lines)
