"""Column normalization and validation for handling schema drift between deliveries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import KEY_WIDTH, is_valid_key


class MissingColumnsError(KeyError):
    """Raised when a table or file is missing required columns."""

    def __init__(
        self, missing: Sequence[str], present: Sequence[str], source: str = "the input"
    ):
        super().__init__(f"{source} lacks {list(missing)}; it has {list(present)}")
        self.missing = list(missing)
        self.present = list(present)


def normalize_headers(rows: DataFrame, upper: bool = False) -> DataFrame:
    """Strip the byte-order mark and surrounding whitespace from column names and normalize case."""
    names = [name.removeprefix("\ufeff").strip() for name in rows.columns]
    return rows.toDF(*(name.upper() if upper else name.lower() for name in names))


def resolve_alias(rows: DataFrame, target: str, candidates: Sequence[str]) -> DataFrame:
    """Rename the first existing column in ``candidates`` to ``target`` if ``target`` is missing."""
    source_col = next(
        (name for name in (target, *candidates) if name in rows.columns), target
    )
    return rows.withColumnRenamed(source_col, target)


def require_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``rows``, or fail fast with :class:`MissingColumnsError` if any column is missing."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise MissingColumnsError(missing, rows.columns)
    return rows


def default_columns(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    missing = {
        name: value for name, value in defaults.items() if name not in rows.columns
    }
    return rows.withColumns(missing) if missing else rows


def select_present(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the columns in ``names`` that exist, in the order given."""
    return rows.select(*(name for name in names if name in rows.columns))


def fill_from_fallback(
    rows: DataFrame, target_col: str, fallback_col: str, placeholders: Sequence[str]
) -> DataFrame:
    """Replace nulls and placeholders in ``target_col`` with non-null ``fallback_col`` values."""
    value = F.col(target_col)
    return rows.withColumn(
        target_col,
        F.coalesce(
            F.when(~value.isin(*placeholders), value), F.col(fallback_col), value
        ),
    )


def fill_null_strings(
    rows: DataFrame, value: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Fill nulls in string columns, optionally limited to the existing columns in ``names``."""
    subset = [name for name in rows.columns if names is None or name in names]
    return rows.na.fill(value, subset)


def filter_valid_key(rows: DataFrame, key: str, width: int = KEY_WIDTH) -> DataFrame:
    """Keep the rows whose key has exactly ``width`` characters and is not all zeros."""
    return rows.where(is_valid_key(F.col(key), width))


def drop_null_rows(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of ``names`` is null."""
    return rows.na.drop(subset=list(names))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
