"""Document quality scoring with a similarity-weighted k-nearest-neighbours classifier.

Documents are compared in a latent semantic space spanned by the top singular vectors of the
labelled documents' TF-IDF matrix. Each word yields three features: its hash, its shape, and the
distance to its previous occurrence. These capture vocabulary, typography and repetition.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm import batches
from fundlake.llm.examples import sample_labelled_documents
from fundlake.llm.words import WordBatch

# Number of feature buckets for words, word shapes and repeat distances.
_WORD_TERMS = 1507
_SHAPE_TERMS = 509
_RECURRENCE_TERMS = 32
N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS
# Documents per block. Bounds the size of the in-memory document-by-example similarity matrix.
_BLOCK_ROWS = 256
# Maps each byte to its character class for word shapes. Punctuation maps to itself.
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.int64)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted k-NN model: labelled unit vectors and the projection into their latent space.

    Model size is bounded by the arguments of :func:`fit_quality_classifier` (1.6 MB by default).
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a text quality ``score`` from 0 to 1 for each input row.

        The score is the mean label of the nearest examples, weighted by exact cosine similarity.
        Examples tied with the k-th neighbour are included. A text with no similar examples, such as
        a null or empty one, gets the mean training label, or 0.5 if the training set is empty.
        Duplicate rows and null ids are preserved, empty input returns no rows, and other columns
        are ignored.
        """
        model = batches.broadcast_with_class(docs.sparkSession, self)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([model.value.vote(block) for block in _blocks(texts)])
            )

        scores = batches.map_chunks(batches.sanitize_text(), score_batch, "double")
        return docs.select("doc_id", scores.alias("score"))

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score one block of texts by a weighted vote of their nearest neighbours."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        embeddings = _l2_normalize(
            compute_term_frequencies(texts).astype(np.float64) @ self.projection
        )
        # Round so that ties are exact regardless of how the matrix multiplication is blocked.
        similarity = (embeddings @ self.vectors.T).round(9)
        kth = -min(self.n_neighbours, len(self.labels))
        threshold = np.partition(similarity, kth, axis=1)[:, kth, None]
        text_idx, example_idx = np.nonzero(similarity >= np.maximum(threshold, 1e-9))
        weights = similarity[text_idx, example_idx]
        weight_sum = np.bincount(text_idx, weights, len(texts))
        weighted_label_sum = np.bincount(
            text_idx, weights * self.labels[example_idx], len(texts)
        )
        return np.divide(
            weighted_label_sum,
            weight_sum,
            np.full(len(texts), self.labels.mean()),
            where=weight_sum > 0,
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    n_dimensions: int = 64,
    n_neighbours: int = 7,
) -> QualityClassifier:
    """Fit on up to ``max_examples`` full texts drawn by :func:`sample_labelled_documents`."""

    def featurize(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [compute_term_frequencies(block) for block in _blocks(texts)], axis=None
        )
        return batches.to_binary(features, np.arange(len(texts) + 1) * N_TERMS)

    sample = sample_labelled_documents(docs, labels, max_examples)
    terms = batches.map_chunks(F.col("text"), featurize, "binary").alias("terms")
    examples = sample.select("draw", "label", terms).toArrow().sort_by("draw")
    flat_tf, _ = batches.from_binary(
        examples["terms"].combine_chunks(), np.dtype(np.float32)
    )
    tf = flat_tf.reshape(-1, N_TERMS)

    idf = 1 + np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)))
    idf = idf.astype(np.float32)
    projection = idf[:, None] * _compute_top_singular_vectors(
        _l2_normalize(tf * idf), n_dimensions
    )
    train_labels = examples["label"].to_numpy().astype(np.float64)
    return QualityClassifier(
        projection, _l2_normalize(tf @ projection), train_labels, n_neighbours
    )


def compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a hashed document-term matrix with square-root-scaled counts."""
    words = WordBatch.split(texts)
    text_idx = batches.get_segment_ids(words.bounds)
    hashes, _ = words.shingle_hashes(1)
    term_indices = (
        (hashes % _WORD_TERMS).astype(np.int64),
        _WORD_TERMS + _encode_word_shapes(words) % _SHAPE_TERMS,
        _WORD_TERMS + _SHAPE_TERMS + _encode_repeat_distances(hashes, text_idx),
    )
    flat_idx = np.concatenate(
        [text_idx * N_TERMS + term_idx for term_idx in term_indices]
    )
    counts = np.bincount(flat_idx, minlength=len(texts) * N_TERMS)
    return np.sqrt(counts.reshape(-1, N_TERMS), dtype=np.float32)


def _encode_word_shapes(words: WordBatch) -> np.ndarray:
    """Encode the character classes of each word's first byte and last two bytes as one integer."""
    data, offsets = batches.get_bytes_and_offsets(words.flat)
    positions = offsets[:-1], np.maximum(offsets[1:] - 2, offsets[:-1]), offsets[1:] - 1
    first, second_last, last = (_SHAPE_OF_BYTE[data[pos]] for pos in positions)
    return (first * 131 + second_last) * 131 + last


def _encode_repeat_distances(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous use in the text (0 if none)."""
    order = np.argsort(hashes, kind="stable")
    prev, curr = order[:-1], order[1:]
    is_repeat = (hashes[prev] == hashes[curr]) & (text_idx[prev] == text_idx[curr])
    bit_lengths = np.zeros(len(hashes), np.int64)
    bit_lengths[curr[is_repeat]] = np.frexp((curr - prev)[is_repeat])[1]
    return bit_lengths


def _compute_top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized subspace iteration."""
    if not len(matrix):
        return np.zeros((N_TERMS, 1), np.float32)
    basis = np.random.default_rng(0).standard_normal(
        (N_TERMS, n_components + 16), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:n_components].T
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _blocks(texts: pa.Array) -> list[pa.Array]:
    return [
        texts[start : start + _BLOCK_ROWS]
        for start in range(0, len(texts), _BLOCK_ROWS)
    ]
