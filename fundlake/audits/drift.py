"""Distribution drift detection for deliveries whose values are individually valid.

A file reported in thousands, with swapped columns or with an all-zero column passes value-level
validation. Comparing order-of-magnitude histograms across files exposes these errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.numbers import safe_divide, try_number
from fundlake.schemas import FILE_NAME, REPORTED_MEASURES
from fundlake.session import materialize


def compute_measure_drift(raw_daily: DataFrame) -> DataFrame:
    """Compare each file's distribution of each measure with that of all other files combined.

    ``drift`` is the total variation distance between the two magnitude histograms, from 0 to 1, or
    null if there is no other file. ``band`` is the file's most overrepresented bucket, with its
    ``share`` in that file and its ``usual_share`` in the others.
    """
    file_counts = materialize(
        raw_daily.unpivot(FILE_NAME, list(REPORTED_MEASURES), "measure", "text")
        .withColumn("value", try_number(F.col("text")))
        .groupBy(
            FILE_NAME, "measure", _bucket_by_magnitude(F.col("value")).alias("band")
        )
        .agg(F.count("*").alias("n")),
        "bands",
    )
    # Partitions of both windows stay small: one row per band, and at most 22 bands.
    overall_counts = (
        file_counts.groupBy("measure", "band")
        .agg(F.sum("n").alias("n_overall"))
        .withColumn(
            "all_values", F.sum("n_overall").over(Window.partitionBy("measure"))
        )
    )
    n, n_values = F.col("n"), F.col("n_values")
    shares = (
        file_counts.join(overall_counts, ["measure", "band"])
        .withColumn("n_values", F.sum(n).over(Window.partitionBy(FILE_NAME, "measure")))
        .withColumns(
            {
                "share": n / n_values,
                "usual_share": safe_divide(
                    F.col("n_overall") - n, F.col("all_values") - n_values
                ),
            }
        )
    )
    excess_share = F.col("share") - F.col("usual_share")
    summary = shares.groupBy(FILE_NAME, "measure", "n_values").agg(
        F.sum(F.when(excess_share < 0, 0).otherwise(excess_share)).alias("drift"),
        F.max_by(
            F.struct("band", "share", "usual_share"), F.struct(excess_share, "band")
        ).alias("most"),
    )
    return summary.select(FILE_NAME, "measure", "n_values", "drift", "most.*")


def _bucket_by_magnitude(value: Column) -> Column:
    n_digits = F.length(value.cast("long").cast("string"))
    return (
        F.when(value >= 1, F.concat(n_digits.cast("string"), F.lit("-digit")))
        .when(value > 0, "fraction")
        .when(value == 0, "zero")
        .when(value < 0, "negative")
        .otherwise("unusable")
    )
