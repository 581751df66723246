"""Database-style type and constraint checks, which Parquet tables do not enforce."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from fundlake.functions.numbers import round_decimal
from fundlake.operators.columns import default_columns, union_all


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. Non-nullable fields are treated as NOT NULL."""

    name: str
    schema: StructType
    primary_key: str
    business_key: str
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    # For database exports: column defaults as SQL expressions, and the columns to index.
    defaults: Mapping[str, str] = field(default_factory=dict)
    indexed: tuple[str, ...] = ()


def round_to_scale(value: Column, target_type: DataType) -> Column:
    """Round half away from zero to the scale of a decimal or integral ``target_type``."""
    if isinstance(target_type, DecimalType):
        return round_decimal(value, target_type.scale)
    return round_decimal(value, 0) if isinstance(target_type, IntegralType) else value


def conform_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Round and cast columns to their types in ``schema``. Check :func:`fits_types` first."""
    return df.withColumns(
        {
            column.name: round_to_scale(F.col(column.name), column.dataType).cast(
                column.dataType
            )
            for column in schema
            if column.name in df.columns
        }
    )


def fits_types(df: DataFrame, schema: StructType) -> Column:
    """Return a condition that is true when no rounded value overflows its type in ``schema``."""
    return ~reduce(
        operator.or_, _build_overflow_conditions(df, schema).values(), F.lit(False)
    )


def check_constraints(
    df: DataFrame, spec: TableSpec, stored: DataFrame | None = None
) -> DataFrame:
    """Count the rows that would violate each constraint in ``spec`` if appended to ``stored``.

    Returns one row per ``rule`` ('not_null', 'length', 'range' or 'unique') and ``column_name``,
    with ``n_checked``, ``n_violations`` and ``first_key``, the smallest violating business key.
    Missing columns are treated as null, except for a primary key that is yet to be generated.
    """
    expected_fields = [
        column for column in spec.schema if column.name != spec.primary_key
    ]
    df = default_columns(
        df, {c.name: F.lit(None).cast(c.dataType) for c in expected_fields}
    )
    unique_cols = [
        name for name in (spec.primary_key, *spec.unique) if name in df.columns
    ]
    return union_all(
        [
            _check_values(df, spec),
            *(_check_unique(df, stored, spec, name) for name in unique_cols),
        ]
    )


def _build_overflow_conditions(df: DataFrame, schema: StructType) -> dict[str, Column]:
    return {
        column.name: F.col(column.name).isNotNull()
        & round_to_scale(F.col(column.name), column.dataType)
        .try_cast(column.dataType)
        .isNull()
        for column in schema
        if column.name in df.columns
        and isinstance(column.dataType, DecimalType | IntegralType)
    }


def _check_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Check the not-null, length and range constraints in a single pass."""
    required_cols = [
        c.name for c in spec.schema if not c.nullable and c.name in df.columns
    ]
    rules = [
        *(("not_null", name, F.col(name).isNull()) for name in required_cols),
        *(
            ("length", name, F.length(name) > limit)
            for name, limit in spec.max_lengths.items()
        ),
        *(
            ("range", name, is_violation)
            for name, is_violation in _build_overflow_conditions(
                df, spec.schema
            ).items()
        ),
    ]
    key = F.col(spec.business_key).cast("string")
    results = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_checked"),
            F.count_if(is_violation).alias("n_violations"),
            F.min(F.when(is_violation, key)).alias("first_key"),
        )
        for rule, name, is_violation in rules
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _check_unique(
    df: DataFrame, stored: DataFrame | None, spec: TableSpec, unique_col: str
) -> DataFrame:
    """Count the new rows that duplicate a value in a stored row or another new row."""
    value = F.col(unique_col).alias("value")
    key = F.col(spec.business_key).cast("string").alias("key")
    value_dfs = [df.select(value, key, F.lit(True).alias("is_new"))]
    if stored is not None:
        value_dfs.append(stored.select(value))
    value_counts = (
        union_all(value_dfs)
        .groupBy("value")
        .agg(
            F.count("is_new").alias("n_new"),
            F.least(F.count("is_new"), F.count("*") - 1).alias("n_surplus"),
            F.min("key").alias("key"),
        )
    )
    return value_counts.agg(
        F.lit("unique").alias("rule"),
        F.lit(unique_col).alias("column_name"),
        F.zeroifnull(F.sum("n_new")).alias("n_checked"),
        F.zeroifnull(F.sum("n_surplus")).alias("n_violations"),
        F.min(F.when(F.col("n_surplus") > 0, F.col("key"))).alias("first_key"),
    )
