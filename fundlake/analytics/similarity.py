"""Similarity search for funds with highly correlated returns, such as feeders of one portfolio."""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.analytics.history import get_current_funds
from fundlake.analytics.vectors import (
    MIN_VECTOR_DAYS,
    ReturnMatrix,
    build_return_histories,
)
from fundlake.operators.tiles import compare_in_tiles
from fundlake.schemas import FUND, MANAGER, NOT_INFORMED
from fundlake.session import materialize

FUNDS_PER_BUCKET = 64
MIN_BITS = 4
SIGNATURE_BITS = 512
HYPERPLANE_SEED = 7

# A variance below this fraction of its sum of squares is dominated by rounding error.
_CANCELLATION_TOLERANCE = 1e-6
_PAIR_BATCH_SIZE = 2_000


def find_correlated_funds_by_manager(
    facts: DataFrame, funds: DataFrame, threshold: float = 0.9
) -> DataFrame:
    """Find same-manager fund pairs with a return correlation of at least ``threshold``.

    The result is exact, and pairs need at least 60 shared dates. Shared dates differ per pair,
    which rules out an index, so correlations are computed as distributed matrix products over
    tiles of each manager's funds. Only matching pairs are emitted as rows.
    """

    def correlate_tile(table: pa.Table, split: int) -> pa.Table:
        slices = slice(split or None), slice(split, None)
        n_days, correlation = _compute_pairwise_correlations(
            ReturnMatrix.of(table), *slices
        )
        row_idx, col_idx = _get_match_indices(
            (correlation >= threshold) & (n_days >= MIN_VECTOR_DAYS), split
        )
        return pa.table(
            {
                MANAGER: table[MANAGER].take(row_idx),
                **_build_pair_columns(table, row_idx, col_idx + split),
                "n_days": n_days[row_idx, col_idx].astype(np.int64),
                "correlation": np.minimum(correlation[row_idx, col_idx], 1),
            }
        )

    fund_managers = get_current_funds(funds, MANAGER).where(
        F.col(MANAGER) != NOT_INFORMED
    )
    histories = materialize(
        build_return_histories(facts).join(fund_managers, FUND), "histories"
    )
    schema = f"{MANAGER} string, fund_a string, fund_b string, n_days long, correlation double"
    return compare_in_tiles(histories, [MANAGER], FUND, correlate_tile, schema)


def find_similar_funds(
    facts: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 0.01,
    bits: int | None = None,
) -> DataFrame:
    """Find fund pairs market-wide whose returns have a cosine similarity of at least ``threshold``.

    Random-hyperplane locality-sensitive hashing (LSH) buckets the funds in several bands of
    ``bits`` bits each; by default, the bucket count scales with the number of funds. Buckets hold
    only fund keys and compact signatures. Histories are joined to candidate pairs with a small
    Hamming distance, so every returned similarity is exact. Regardless of ``bits``, a pair at the
    threshold is missed with probability ``miss_rate``, and more similar pairs less often.
    """
    histories = materialize(build_return_histories(facts), "histories")
    bits = bits or max(MIN_BITS, (histories.count() // FUNDS_PER_BUCKET).bit_length())
    # Probability that a hyperplane separates a pair at the threshold. The miss rate is split
    # evenly between bucketing and signature filtering.
    p_separated = math.acos(threshold) / math.pi
    n_bands = math.ceil(
        math.log(miss_rate / 2) / math.log1p(-((1 - p_separated) ** bits))
    )
    distance_stddev = math.sqrt(SIGNATURE_BITS * p_separated * (1 - p_separated))
    max_distance = (
        NormalDist(SIGNATURE_BITS * p_separated, distance_stddev).inv_cdf(
            1 - miss_rate / 2
        )
        + 1
    )

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_bits = _compute_lsh_signatures(
                ReturnMatrix.of(batch), SIGNATURE_BITS + n_bands * bits
            )
            signatures = list(
                map(bytes, np.packbits(hash_bits[:, :SIGNATURE_BITS], axis=1))
            )
            buckets = hash_bits[:, SIGNATURE_BITS:].reshape(-1, n_bands, bits) @ (
                1 << np.arange(bits)
            )
            columns = {
                FUND: batch[FUND],
                "signature": signatures,
                "buckets": list(buckets),
            }
            yield pa.record_batch(columns)

    def find_candidate_pairs(table: pa.Table, split: int) -> pa.Table:
        packed = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8)
        signs = (
            np.unpackbits(packed).reshape(-1, SIGNATURE_BITS).astype(np.float32) * 2 - 1
        )
        hamming_distance = (
            SIGNATURE_BITS - signs[: split or None] @ signs[split:].T
        ) / 2
        row_idx, col_idx = _get_match_indices(hamming_distance <= max_distance, split)
        return pa.table(_build_pair_columns(table, row_idx, col_idx + split))

    def compute_similarities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_histories = pa.Table.from_struct_array(
                pa.concat_arrays([batch["a"], batch["b"]])
            )
            vectors_a, vectors_b = np.split(
                ReturnMatrix.of(pair_histories).unit_vectors(), 2
            )
            similarity = pa.array(np.minimum(np.vecdot(vectors_a, vectors_b), 1))
            yield batch.select(["fund_a", "fund_b"]).append_column(
                "similarity", similarity
            )

    sketches = histories.mapInArrow(
        build_sketches, f"{FUND} string, signature binary, buckets array<long>"
    )
    banded = materialize(sketches, "sketches").select(
        FUND, "signature", F.posexplode("buckets").alias("band", "bucket")
    )
    pair_schema = "fund_a string, fund_b string"
    pairs = compare_in_tiles(
        banded, ["band", "bucket"], FUND, find_candidate_pairs, pair_schema
    ).distinct()
    for side in "ab":
        history = histories.select(FUND, F.struct("days", "returns")).toDF(
            f"fund_{side}", side
        )
        pairs = pairs.join(history, f"fund_{side}")
    scored_pairs = pairs.mapInArrow(
        compute_similarities, f"{pair_schema}, similarity double"
    )
    return scored_pairs.where(F.col("similarity") >= threshold)


def _compute_lsh_signatures(matrix: ReturnMatrix, n_planes: int) -> np.ndarray:
    """Return a sign bit per fund and hyperplane. Seeding gives every task the same hyperplanes."""
    seeds = ([HYPERPLANE_SEED, day] for day in matrix.days.astype(np.uint32))
    planes = np.array(
        [np.random.default_rng(seed).standard_normal(n_planes) for seed in seeds]
    )
    return matrix.centred @ planes > 0


def _compute_pairwise_correlations(
    matrix: ReturnMatrix, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return each left-right pair's shared date count and Pearson's r on those dates (or NaN)."""
    x, y = matrix.centred[left], matrix.centred[right]
    has_x = matrix.present[left].astype(float)
    has_y = matrix.present[right].astype(float)
    n_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n_days
        sq_dev_y = sum_sq_y - sum_y**2 / n_days
        correlation = (x @ y.T - sum_x * sum_y / n_days) / np.sqrt(sq_dev_x * sq_dev_y)
    is_unstable = (sq_dev_x <= _CANCELLATION_TOLERANCE * sum_sq_x) | (
        sq_dev_y <= _CANCELLATION_TOLERANCE * sum_sq_y
    )
    unstable_rows, unstable_cols = np.nonzero(is_unstable & (n_days >= MIN_VECTOR_DAYS))
    for start in range(0, len(unstable_rows), _PAIR_BATCH_SIZE):
        row_idx = unstable_rows[start:][:_PAIR_BATCH_SIZE]
        col_idx = unstable_cols[start:][:_PAIR_BATCH_SIZE]
        shared_mask = has_x[row_idx] * has_y[col_idx]
        unit_vectors = _standardize_rows(x[row_idx], shared_mask), _standardize_rows(
            y[col_idx], shared_mask
        )
        correlation[row_idx, col_idx] = np.vecdot(*unit_vectors)
    return n_days, correlation


def _standardize_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Centre and L2-normalise each row's values selected by ``mask``; NaN if they are all equal."""
    first_value = np.take_along_axis(values, mask.argmax(axis=1)[:, None], axis=1)
    shifted = (values - first_value) * mask
    centred = (
        shifted - np.average(shifted, axis=1, weights=mask, keepdims=True)
    ) * mask
    with np.errstate(invalid="ignore"):
        return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _get_match_indices(is_match: np.ndarray, split: int) -> tuple[np.ndarray, ...]:
    """Return the row and column indices of matches, counting each pair once in a tile self-join."""
    return np.nonzero(is_match if split else np.triu(is_match, 1))


def _build_pair_columns(
    table: pa.Table, left: np.ndarray, right: np.ndarray
) -> dict[str, pa.Array]:
    fund_keys = table[FUND].take(left), table[FUND].take(right)
    return {
        "fund_a": pc.min_element_wise(*fund_keys),
        "fund_b": pc.max_element_wise(*fund_keys),
    }
