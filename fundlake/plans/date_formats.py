"""Detect the date format of each raw file, so that records with day-first dates are not dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import ISO_DATE, parse_exact_date
from fundlake.operators.joins import lookup_join
from fundlake.schemas import REPORT_DATE, FILE_NAME

DATE_FORMAT = "date_format"
DEFAULT_DATE_FORMATS = (ISO_DATE, "dd/MM/yyyy")


def detect_date_formats(
    raw_df: DataFrame, order_by: str, candidates: Sequence[str]
) -> DataFrame:
    """Infer each file's ``date_format`` from its first date that matches a candidate format.

    Records are ordered by ``order_by``. The format is null if no date in the file matches.
    """
    matched_format = F.coalesce(
        *(
            F.when(parse_exact_date(F.col(REPORT_DATE), fmt).isNotNull(), fmt)
            for fmt in candidates
        )
    )
    row_formats_df = raw_df.select(
        FILE_NAME, order_by, matched_format.alias(DATE_FORMAT)
    )
    first_format = F.min_by(
        DATE_FORMAT, F.when(F.col(DATE_FORMAT).isNotNull(), F.col(order_by))
    )
    return row_formats_df.groupBy(FILE_NAME).agg(first_format.alias(DATE_FORMAT))


def with_iso_dates(
    raw_df: DataFrame, formats_df: DataFrame, candidates: Sequence[str]
) -> DataFrame:
    """Normalize dates to yyyy-MM-dd strings before cleaning.

    A date that does not match its file's format becomes null, even if it matches another candidate.
    """
    parsed_date = F.coalesce(
        *(
            F.when(F.col(DATE_FORMAT) == fmt, parse_exact_date(F.col(REPORT_DATE), fmt))
            for fmt in candidates
        )
    )
    return (
        lookup_join(raw_df, formats_df, [FILE_NAME])
        .withColumn(REPORT_DATE, parsed_date.cast("string"))
        .drop(DATE_FORMAT)
    )
