"""Extract common factors from daily fund returns with principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.analytics.vectors import ReturnMatrix, build_return_histories
from fundlake.schemas import REPORT_DATE
from fundlake.session import create_local_dataframe


def compute_return_factors(facts: DataFrame, n_factors: int = 3) -> DataFrame:
    """Compute each factor's ``weight`` per date and its explained variance ratio.

    Tasks compute partial Gram matrices of their funds' unit return vectors, and Spark sums them.
    Only that date-by-date matrix is collected and decomposed, so its size depends on the number of
    dates, not the number of funds.
    """
    partial_grams = build_return_histories(facts).mapInArrow(
        _compute_gram_matrices, "day int, other int, product double"
    )
    gram_entries = (
        partial_grams.groupBy("day", "other")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    days, row_indices = np.unique(gram_entries["day"].to_numpy(), return_inverse=True)
    gram = np.zeros((len(days), len(days)))
    gram[row_indices, np.searchsorted(days, gram_entries["other"].to_numpy())] = (
        gram_entries["product"].to_numpy()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="L")

    rows = []
    for factor in range(1, min(n_factors, len(days)) + 1):
        weights = eigenvectors[:, -factor]
        weights = weights * np.sign(weights[np.abs(weights).argmax()])
        # Every fund contributes a unit vector, so the trace is the number of funds.
        explained_share = eigenvalues[-factor] / gram.trace()
        dates = days.astype("datetime64[D]").tolist()
        rows += [
            (factor, day, weight, explained_share)
            for day, weight in zip(dates, weights)
        ]
    schema = f"factor int, {REPORT_DATE} date, weight double, explained_share double"
    return create_local_dataframe(facts.sparkSession, rows, schema)


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lower triangle of each batch's date-by-date Gram matrix."""
    for batch in batches:
        matrix = ReturnMatrix.of(batch)
        vectors = matrix.unit_vectors()
        row_indices, col_indices = np.tril_indices(len(matrix.days))
        yield pa.record_batch(
            {
                "day": matrix.days[row_indices],
                "other": matrix.days[col_indices],
                "product": (vectors.T @ vectors)[row_indices, col_indices],
            }
        )
