"""Parse delimited text whose quoted fields may contain separators and line breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.joins import lookup_join
from fundlake.operators.series import Series, bucket_number
from fundlake.session import materialize

SEPARATOR = ";"

# Sentinels: two code points that Unicode reserves for internal use. Source data never has them.
_LAST_FIELD = chr(0xFDD0)
_EMPTY_FIELD = chr(0xFDD1)
_CSV_OPTIONS = {"sep": SEPARATOR, "escape": '"', "nullValue": _EMPTY_FIELD}

_QUOTED = '"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = (
    rf'^(?:(?:{_QUOTED}"|(?!"))[^{SEPARATOR}]*+{SEPARATOR})*+{_QUOTED}\z'
)


def split_fields(records_df: DataFrame, max_width: int) -> DataFrame:
    """Parse each ``record`` into a ``fields`` array of unquoted values.

    A record with an unclosed quote yields more than ``max_width`` fields. A field with text after
    its closing quote is kept verbatim.
    """
    record, parsed = F.col("record"), F.col("parsed")
    text = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    # Spark pads short records with nulls, so append a sentinel field to mark the actual end.
    field_names = [f"field_{i}" for i in range(max_width + 1)]
    schema = ", ".join(f"{name} string" for name in field_names)
    csv_struct = F.from_csv(
        F.concat(text, F.lit(SEPARATOR + _LAST_FIELD)), schema, _CSV_OPTIONS
    )
    padded = F.array(*(F.coalesce(parsed[name], F.lit("")) for name in field_names))
    n_fields = F.pmod(
        F.array_position(padded, _LAST_FIELD) - 1, F.lit(len(field_names) + 1)
    )
    unquoted = F.slice(padded, 1, n_fields)
    fields = F.when(parsed.isNull(), F.split(text, SEPARATOR)).otherwise(unquoted)
    # Wrap these expressions in explode so they run once per record and are not inlined at each use.
    return (
        records_df.withColumn(
            "parsed", F.explode(F.array(F.when(record.contains('"'), csv_struct)))
        )
        .withColumn("fields", F.explode(F.array(fields)))
        .drop("parsed", "record")
    )


def join_quoted_lines(lines_df: DataFrame, slice_width: int | None = None) -> DataFrame:
    """Merge lines (``file_name``, ``position``, ``line``) into records (``record_no``, ``record``).

    A record ends at the first line that leaves no quote open. Records are numbered from 0 in each
    file, and empty lines between them are dropped. If a file ends inside quotes, the lines of that
    record are not collected; it becomes a single ``"`` character. With ``slice_width``, each file
    is processed in slices of at most that many positions.
    """
    file_series = Series(
        ("file_name",), ("position",), ("slice",) if slice_width else ()
    )
    if slice_width:
        lines_df = lines_df.withColumn(
            "slice", bucket_number(F.col("position"), slice_width)
        )

    def materialize_if_sliced(df: DataFrame) -> DataFrame:
        """Materialize ``df`` when slicing, because each sliced step reads its input twice."""
        return materialize(df, "lines") if slice_width else df

    # Evaluate each line from both starting states: outside quotes and inside quotes. If both end
    # in the same state, the line resets the quote state to that value. Otherwise it toggles or
    # preserves it. The current state is therefore given by the last reset and the toggles since.
    line = F.col("line")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    has_quote = line.contains('"')
    lines_df = lines_df.withColumns(
        {
            "opens": has_quote & line.rlike(_ENDS_INSIDE_QUOTES),
            "stays_open": ~has_quote
            | F.concat(F.lit('"'), line).rlike(_ENDS_INSIDE_QUOTES),
        }
    )
    lines_df = file_series.running(
        materialize_if_sliced(lines_df),
        "flips",
        (opens & ~stays_open).cast("long"),
        F.sum,
    )
    state_reset = F.when(opens == stays_open, F.struct("position", "opens", "flips"))
    lines_df = file_series.running(
        materialize_if_sliced(lines_df), "settled", state_reset, F.max
    )
    is_toggled = (F.col("flips") - F.zeroifnull("settled.flips")) % 2 == 1
    ends_record = F.coalesce("settled.opens", F.lit(False)) == is_toggled

    lines_df = lines_df.where(~(ends_record & line.isin("", "\r"))).withColumn(
        "ends", ends_record.cast("long")
    )
    lines_df = materialize_if_sliced(
        lines_df.drop("opens", "stays_open", "flips", "settled")
    )
    numbered_df = file_series.running(lines_df, "ended", F.col("ends"), F.sum)
    if slice_width:
        totals_df = lines_df.groupBy("file_name").agg(F.sum("ends").alias("n_closed"))
        numbered_df = lookup_join(numbered_df, totals_df, ["file_name"])
    else:
        file_window = Window.partitionBy("file_name")
        numbered_df = numbered_df.withColumn(
            "n_closed", F.sum("ends").over(file_window)
        )
    record_no = F.col("ended") - F.col("ends")
    complete_record_line = F.when(
        record_no < F.col("n_closed"), F.struct("position", "line")
    )
    text = F.array_join(
        F.sort_array(F.collect_list(complete_record_line))["line"], "\n"
    )
    return numbered_df.groupBy("file_name", record_no.alias("record_no")).agg(
        F.when(text == "", '"').otherwise(text).alias("record")
    )
