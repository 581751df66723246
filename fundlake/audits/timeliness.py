"""Arrival-time audits of raw reports: reporting completeness and mistyped dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.numbers import parse_number, total
from fundlake.operators.joins import lookup_join
from fundlake.plans.cleaning import parse_daily_keys
from fundlake.schemas import (
    REPORT_DATE,
    FILE_NAME,
    FUND,
    MONEY_TOTAL,
    NET_ASSETS,
    ROW_ID,
)

# Output column -> percentage of a date's funds that must have reported.
COMPLETENESS_THRESHOLDS = {"days_to_half": 50, "days_to_95_pct": 95, "days_to_all": 100}
# Maximum delay between a corrected report date and the record's arrival.
PLAUSIBLE_DELAY_DAYS = 183


def compute_reporting_completeness(raw_daily: DataFrame) -> DataFrame:
    """Compute the days to each completeness threshold, and later revisions, per report date.

    This shows how long to wait before publishing a day's market totals. ``first_assets`` sums each
    fund's net assets as first delivered, ``final_assets`` as last delivered. Within a delivery the
    first record is used, as in cleaning. Reports dated after their arrival or with a mistyped year
    are counted in ``n_misdated`` and excluded from the completeness thresholds.
    """
    earliest_order = F.struct("landed_at", FILE_NAME, ROW_ID)
    latest_order = F.struct("landed_at", FILE_NAME, F.bitwise_not(ROW_ID))
    reports = (
        parse_daily_keys(raw_daily)
        .groupBy(FUND, REPORT_DATE)
        .agg(
            F.bool_and("is_valid").alias("is_valid"),
            F.to_date(F.min("landed_at")).alias("landing_day"),
            parse_number(F.min_by(NET_ASSETS, earliest_order)).alias("first_assets"),
            parse_number(F.max_by(NET_ASSETS, latest_order)).alias("final_assets"),
        )
        .where("is_valid")
    )
    is_misdated = (F.col(REPORT_DATE) > F.col("landing_day")) | _has_mistyped_year()
    reports = _with_proposed_date(reports).withColumn(
        "delay", F.when(~is_misdated, F.datediff("landing_day", REPORT_DATE))
    )
    asset_columns = ("first_assets", "final_assets")
    totals_by_delay = reports.groupBy(REPORT_DATE, "delay").agg(
        F.count("*").alias("n_funds"),
        F.count("delay").alias("n_timed"),
        F.count_if(F.col("first_assets") != F.col("final_assets")).alias("n_revised"),
        *(F.sum(name).alias(name) for name in asset_columns),
    )
    # Window partitions hold one row per day of delay, regardless of the number of funds.
    date_window = Window.partitionBy(REPORT_DATE)
    n_timed = F.sum("n_timed")
    arrived_pct = F.try_divide(
        100 * n_timed.over(date_window.orderBy("delay")), n_timed.over(date_window)
    )
    threshold_delays = [
        F.min(F.when(F.col("arrived_pct") >= percent, F.col("delay"))).alias(name)
        for name, percent in COMPLETENESS_THRESHOLDS.items()
    ]
    return (
        totals_by_delay.withColumn("arrived_pct", arrived_pct)
        .groupBy(REPORT_DATE)
        .agg(
            F.sum("n_funds").alias("n_funds"),
            (F.sum("n_funds") - n_timed).alias("n_misdated"),
            *threshold_delays,
            F.sum("n_revised").alias("n_revised"),
            *(total(name, MONEY_TOTAL).alias(name) for name in asset_columns),
        )
    )


def find_mistyped_years(raw_daily: DataFrame) -> DataFrame:
    """Find records whose year is implausible for their arrival date, and propose a correction.

    Such dates pass cleaning, so a report dated 2042 would remain a fund's latest for decades. The
    ``proposed`` date has the same day and month, falls shortly before the arrival, and its year
    differs by one digit or a permutation of digits. ``fills_gap`` is true if the fund has no
    record for the proposed date.
    """
    records = parse_daily_keys(raw_daily).withColumn(
        "landing_day", F.to_date("landed_at")
    )
    columns = (ROW_ID, FILE_NAME, FUND, REPORT_DATE, "proposed")
    with_proposed = _with_proposed_date(records)
    mistyped = with_proposed.where(_has_mistyped_year() & F.col("is_valid")).select(
        *columns
    )
    reported_dates = records.select(
        FUND, F.col(REPORT_DATE).alias("proposed"), F.lit(False).alias("fills_gap")
    )
    joined = lookup_join(
        mistyped, reported_dates.distinct(), [FUND, "proposed"], "left"
    )
    return joined.select(*columns, "fills_gap").na.fill({"fills_gap": True})


def _with_proposed_date(df: DataFrame) -> DataFrame:
    """Add ``proposed``, the latest anniversary of the report date on or before ``landing_day``."""
    month_offset = 12 * (F.year("landing_day") - F.year(REPORT_DATE))
    same_year_date = F.add_months(REPORT_DATE, month_offset)
    proposed = F.when(same_year_date <= F.col("landing_day"), same_year_date)
    return df.withColumn(
        "proposed", proposed.otherwise(F.add_months(REPORT_DATE, month_offset - 12))
    )


def _has_mistyped_year() -> Column:
    reported_year, proposed_year = (
        F.lpad(F.year(name).cast("string"), 4, "0")
        for name in (REPORT_DATE, "proposed")
    )
    same_digits = F.sort_array(F.split(reported_year, "")) == F.sort_array(
        F.split(proposed_year, "")
    )
    return (
        (F.col("proposed") != F.col(REPORT_DATE))
        & (F.dayofmonth("proposed") == F.dayofmonth(REPORT_DATE))
        & (F.datediff("landing_day", "proposed") <= PLAUSIBLE_DELAY_DAYS)
        & (same_digits | (F.levenshtein(reported_year, proposed_year) == 1))
    )
