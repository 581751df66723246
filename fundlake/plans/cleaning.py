"""Cleaning: convert raw registry and daily records into typed, deduplicated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import parse_date
from fundlake.functions.finance import net_flow
from fundlake.functions.numbers import parse_number
from fundlake.functions.text import clean_key, null_if_token
from fundlake.operators.columns import (
    default_columns,
    fill_from_fallback,
    fill_null_strings,
    normalize_headers,
    require_columns,
    resolve_alias,
    select_present,
)
from fundlake.operators.dedup import keep_first
from fundlake.schemas import (
    ATTRIBUTES,
    CITY,
    FUND_CLASS,
    REPORT_DATE,
    FILE_NAME,
    REPORTED_MEASURES,
    FUND,
    FUND_TYPE,
    INFLOW,
    MEASURES,
    NET_FLOW,
    UNKNOWN_STATE,
    NOT_INFORMED,
    REDEMPTIONS,
    ROW_ID,
    STATE,
)

REGISTRY_PATTERN = "cad_fi*.csv"
DAILY_PATTERN = "inf_diario_fi_*.csv"

# Header aliases for the fund key in daily files, in order of preference.
KEY_HEADERS = ("CNPJ_FUNDO", "CNPJ_FUNDO_CLASSE", "CNPJ_FUNDO_EXCL")
# Placeholder values that registry files use for a missing fund class.
CLASS_PLACEHOLDERS = ("ND", NOT_INFORMED, "NONE")

REGISTRY_LAYOUT = {name: (name.upper(),) for name in (FUND, *ATTRIBUTES)}
DAILY_LAYOUT = {
    FUND: KEY_HEADERS,
    **{name: (name.upper(),) for name in (REPORT_DATE, *REPORTED_MEASURES)},
}


def clean_registry(raw_df: DataFrame, order_by: Sequence[str] = (ROW_ID,)) -> DataFrame:
    """Return the first record per valid fund key, ordered by ``order_by``, with nulls filled.

    An unknown class falls back to the fund type, and missing values become "not informed".
    Whitespace and case are preserved.
    """
    deduped_df = deduplicate_registry(raw_df, order_by)
    return valid_registry_rows(
        fill_null_strings(nullify_missing_markers(deduped_df), NOT_INFORMED, ATTRIBUTES)
    )


def parse_registry_keys(raw_df: DataFrame) -> DataFrame:
    """Normalize the fund key and add ``is_valid``, which is true if the result is not null."""
    normalized_df = require_columns(normalize_headers(raw_df), [FUND])
    parsed_df = normalized_df.withColumn(FUND, clean_key(F.col(FUND)))
    return parsed_df.withColumn("is_valid", F.col(FUND).isNotNull())


def nullify_missing_markers(df: DataFrame) -> DataFrame:
    """Replace missing-value markers in the attribute columns with nulls."""
    attribute_cols = [name for name in ATTRIBUTES if name in df.columns]
    return df.withColumns({name: null_if_token(F.col(name)) for name in attribute_cols})


def deduplicate_registry(raw_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the first record per normalized fund key, with ``n_records`` and ``is_valid``."""
    projected_df = select_present(
        parse_registry_keys(raw_df), [FUND, *ATTRIBUTES, *order_by, "is_valid"]
    )
    return keep_first(projected_df, [FUND], order_by, count_as="n_records")


def valid_registry_rows(groups: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`deduplicate_registry` in the lake schema.

    Missing values must already be filled, so that a null means the source lacks the column.
    """
    null_defaults = dict.fromkeys(ATTRIBUTES, F.lit(None).cast("string"))
    valid_df = default_columns(groups.where("is_valid"), null_defaults).select(
        FUND, *ATTRIBUTES
    )
    filled_df = fill_from_fallback(valid_df, FUND_CLASS, FUND_TYPE, CLASS_PLACEHOLDERS)
    return filled_df.na.fill(
        {FUND_CLASS: NOT_INFORMED, STATE: UNKNOWN_STATE, CITY: NOT_INFORMED}
    )


def clean_daily(raw_df: DataFrame, order_by: str = ROW_ID) -> DataFrame:
    """Return the first record per file, fund and date, with typed measures and net flow.

    Records are ordered by ``order_by``, and those without a valid key or date are dropped.
    Duplicates across files are kept.
    """
    return valid_daily_rows(deduplicate_daily(raw_df, order_by))


def parse_daily_keys(raw_df: DataFrame) -> DataFrame:
    """Normalize the fund key, parse the date and add ``is_valid``, true if neither is null."""
    normalized_df = resolve_alias(
        normalize_headers(raw_df), FUND, [name.lower() for name in KEY_HEADERS]
    )
    parsed_df = require_columns(normalized_df, [FUND, REPORT_DATE]).withColumns(
        {FUND: clean_key(F.col(FUND)), REPORT_DATE: parse_date(F.col(REPORT_DATE))}
    )
    return parsed_df.withColumn(
        "is_valid", F.col(FUND).isNotNull() & F.col(REPORT_DATE).isNotNull()
    )


def parse_measures(df: DataFrame) -> DataFrame:
    """Parse the measures as numbers and add net flow. Missing or unparseable values become zero."""
    with_defaults_df = default_columns(
        df, {name: F.lit("0") for name in REPORTED_MEASURES}
    )
    parsed_df = with_defaults_df.withColumns(
        {name: parse_number(F.col(name)) for name in REPORTED_MEASURES}
    )
    return parsed_df.withColumn(NET_FLOW, net_flow(F.col(INFLOW), F.col(REDEMPTIONS)))


def deduplicate_daily(raw_df: DataFrame, order_by: str) -> DataFrame:
    """Return the first record per fund, date and file, with ``n_records`` and ``is_valid``.

    Measures remain strings: they are smaller that way, and only retained rows need parsing. Invalid
    records are deduplicated too, because filtering first would normalize every key twice.
    """
    parsed_df = default_columns(parse_daily_keys(raw_df), {FILE_NAME: F.lit("")})
    projected_df = select_present(
        parsed_df,
        [FUND, REPORT_DATE, FILE_NAME, *REPORTED_MEASURES, order_by, "is_valid"],
    )
    return keep_first(
        projected_df, [FUND, REPORT_DATE, FILE_NAME], [order_by], count_as="n_records"
    )


def valid_daily_rows(groups: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`deduplicate_daily` in the lake schema."""
    return parse_measures(groups.where("is_valid")).select(
        FUND, REPORT_DATE, *MEASURES, FILE_NAME
    )
