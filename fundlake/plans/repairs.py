"""Normalize Brazilian date and number formats in daily records before cleaning discards them.

Cleaning is strict: it drops a record dated ``31/01/2024`` and parses ``1.234,56`` as zero. Running
:func:`repair_daily` first converts such values, and only those, to the expected format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import parse_date
from fundlake.functions.numbers import is_number
from fundlake.schemas import REPORT_DATE, FILE_NAME, REPORTED_MEASURES, ROW_ID

_DAY_FIRST_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
# Optional currency symbol, dots as thousands separators and a decimal comma.
_AMOUNT_PATTERN = r"(?:R\$ *+)?-?(?:[0-9]{1,3}(?:\.[0-9]{3})++|[0-9]++)(?:,[0-9]++)?"
# Accounting notation puts negative amounts in parentheses.
_ACCOUNTING_AMOUNT_PATTERN = rf"^ *+(?:{_AMOUNT_PATTERN}|\({_AMOUNT_PATTERN}\)) *+\z"


def repair_daily(raw_df: DataFrame) -> DataFrame:
    """Normalize every repairable value in the raw records, keeping the columns as strings."""
    return raw_df.withColumns(
        {
            name: F.coalesce(expr, name)
            for name, expr in _build_repair_expressions(raw_df).items()
        }
    )


def build_repair_log(raw_df: DataFrame) -> DataFrame:
    """Return one row per value :func:`repair_daily` changes, with ``as_filed`` and ``repaired``."""
    log_entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("as_filed"),
            expr.alias("repaired"),
        )
        for name, expr in _build_repair_expressions(raw_df).items()
    ]
    return raw_df.select(ROW_ID, FILE_NAME, F.inline(F.array(*log_entries))).na.drop(
        subset="repaired"
    )


def _build_repair_expressions(raw_df: DataFrame) -> dict[str, Column]:
    """Map each column to its repair expression, which is null if no repair is needed or possible."""
    measure_repairs = {
        name: _repair_number(F.col(name))
        for name in REPORTED_MEASURES
        if name in raw_df.columns
    }
    return {REPORT_DATE: _repair_date(F.col(REPORT_DATE)), **measure_repairs}


def _repair_date(text: Column) -> Column:
    iso_date = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
    return F.when(text.contains("/") & parse_date(iso_date).isNotNull(), iso_date)


def _repair_number(text: Column) -> Column:
    sign = F.when(text.rlike("[(-]"), "-").otherwise("")
    digits = F.translate(F.regexp_replace(text, "[^0-9,]", ""), ",", ".")
    return F.when(
        ~is_number(text) & text.rlike(_ACCOUNTING_AMOUNT_PATTERN),
        F.concat(sign, digits),
    )
