"""Toxicity scoring that compares compressed sizes under two zstandard dictionaries.

A toxic document is mostly non-toxic text around a few abusive words. Windows are therefore one word
long to avoid diluting the signal, and the toxic dictionary is trained on fragments specific to
toxic documents. Compression also rewards partial matches, so the model generalizes to inflections
not seen in training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm import batches
from fundlake.llm.examples import sample_labelled_documents
from fundlake.llm.words import WordCache, WordBatch
from fundlake.session import create_local_dataframe, materialize

DICTIONARY_BYTES = 1 << 16
# Minimum percent savings for a window to count as a hit. Calibration fits a weight per threshold.
SAVINGS_THRESHOLDS = (20, 33, 40, 50, 57, 66)
# Documents are scored on their worst passage of this many words, so length cannot dilute abuse.
PASSAGE_WORDS = 400
# The match-finder tables are sized to cover nearly all of a dictionary.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_BTOPT,
    "min_match": 5,
    "target_length": 32,
    "search_log": 5,
    "hash_log": 17,
    "chain_log": 18,
    "window_log": 18,
}
_N_FOLDS = 4
_CHUNK_BYTES = 2 << 20
# A word's fragments are its stems of these lengths, plus the word truncated to the entry length.
_STEM_CHARS, _ENTRY_CHARS = range(3, 9), 64
# Maximum number of fragments per class collected to the driver for dictionary training.
_MAX_FRAGMENTS = 30_000
# Minimum toxic count and toxic-to-non-toxic ratio for a fragment to be discriminative.
_MIN_USES, _MIN_RATIO = 3, 4
# Two spaces on either side make a whole-word match longer than a substring match.
_WORD_BOUNDARY = "  "
# zstandard leaves very short inputs uncompressed, so each window gets compressible padding.
_PADDING = b"\0" * 32, b"\1" * 16


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the toxic and non-toxic (``ordinary``) dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, toxic: Sequence[str], ordinary: Sequence[str]
    ) -> CompressionDictionaries:
        """Train on the fragments of each class, given in descending order of frequency.

        Non-toxic fragments that are false positives are then added to the non-toxic dictionary.
        """
        initial = cls(
            _train_dictionary_content(toxic), _train_dictionary_content(ordinary)
        )
        false_positives = [
            fragment
            for fragment in ordinary
            if initial.saving(fragment) >= SAVINGS_THRESHOLDS[0]
        ]
        return cls(
            initial.toxic, initial.ordinary + _train_dictionary_content(false_positives)
        )

    def saving(self, window: str) -> int:
        """Return the percent size reduction with the toxic dictionary versus the non-toxic one."""
        data = window.encode().join(_PADDING)
        toxic_size, ordinary_size = [
            len(compress(data)) - overhead for compress, overhead in self._compressors
        ]
        return 100 * (ordinary_size - toxic_size) // max(ordinary_size, toxic_size, 1)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's word count, followed by its maximum hit counts in a single passage.

        There is one hit count for each of ``SAVINGS_THRESHOLDS``. Consecutive repeats count once.
        """
        words = WordBatch.normalized(texts)
        savings = self._cache.apply(words.flat).to_numpy() * ~words.repeats_previous()
        evidence = np.zeros((1 + len(SAVINGS_THRESHOLDS), len(texts)), np.int64)
        evidence[0] = np.diff(words.bounds)
        for max_hits, threshold in zip(evidence[1:], SAVINGS_THRESHOLDS):
            hits = np.flatnonzero(savings >= threshold)
            text_ids = np.searchsorted(words.bounds, hits, "right") - 1
            passage_ends = np.minimum(hits + PASSAGE_WORDS, words.bounds[text_ids + 1])
            np.maximum.at(
                max_hits,
                text_ids,
                np.searchsorted(hits, passage_ends) - np.arange(len(hits)),
            )
        return evidence.T

    def __reduce__(self) -> tuple:
        """Exclude the compressors and the word cache from pickling."""
        return CompressionDictionaries, (self.toxic, self.ordinary)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(
            lambda word: self.saving(_WORD_BOUNDARY + word + _WORD_BOUNDARY), pa.int32()
        )

    @cached_property
    def _compressors(self) -> list[tuple[Callable[[bytes], bytes], int]]:
        """Each dictionary's compress function, with its frame and padding overhead in bytes."""
        params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
        compressors = []
        for content in (self.toxic, self.ordinary):
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
            compressors.append(
                (compressor.compress, len(compressor.compress(b"".join(_PADDING))))
            )
        return compressors


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression over features from two size-bounded compression dictionaries."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the toxicity probability ``score`` for each input row.

        Null and empty texts score like any text without a hit. If the training set was empty or
        had no toxic examples, all scores are low. Duplicate rows and null ids are preserved, empty
        input returns no rows, and other columns are ignored.
        """
        return docs.select("doc_id", self._score_column(docs).alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows whose :meth:`score` is below ``threshold``, keeping all columns."""
        return docs.where(self._score_column(docs) < threshold)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text. Texts must be non-null."""
        return _sigmoid(
            (_build_features(self.dictionaries.evidence(texts)) * self.weights).sum(
                axis=1
            )
        )

    def _score_column(self, docs: DataFrame) -> Column:
        broadcast_model = batches.broadcast_with_class(docs.sparkSession, self)

        def score_chunk(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.probabilities(texts))

        return batches.map_chunks(
            batches.sanitize_text(), score_chunk, "double", _CHUNK_BYTES
        )


def fit_toxicity_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityClassifier:
    """Fit on up to ``max_examples`` full texts from :func:`sample_labelled_documents`.

    The weight of each threshold is calibrated by logistic regression on out-of-fold features:
    each example is evaluated with dictionaries that were trained without it.
    """
    examples = _deduplicate_examples(
        sample_labelled_documents(docs, labels, max_examples)
    )
    examples = examples.withColumn("fold", F.pmod("draw", F.lit(_N_FOLDS)))
    fragments, counts = _count_fragments(examples)
    total_counts = counts.sum(axis=1)
    fold_dictionaries = [
        _train_dictionaries(fragments, total_counts - counts[:, fold])
        for fold in range(_N_FOLDS)
    ]

    def compute_evidence(folds: pa.Array, texts: pa.Array) -> pa.Array:
        evidence = np.empty((len(texts), 1 + len(SAVINGS_THRESHOLDS)), np.int64)
        for fold in np.unique(folds):
            in_fold = folds.to_numpy() == fold
            chunks = batches.iter_chunks(texts.filter(in_fold), _CHUNK_BYTES)
            evidence[in_fold] = np.vstack(
                list(map(fold_dictionaries[fold].evidence, chunks))
            )
        return pa.array(evidence.tolist(), pa.list_(pa.int64()))

    evidence_df = examples.select(
        "label", F.arrow_udf(compute_evidence, "array<long>")("fold", "text")
    )
    rows = sorted([label, *evidence] for label, evidence in evidence_df.collect())
    training_data = np.array(rows, np.int64).reshape(-1, 2 + len(SAVINGS_THRESHOLDS))
    weights = _fit_logistic_regression(
        _build_features(training_data[:, 1:]), training_data[:, 0]
    )
    return ToxicityClassifier(_train_dictionaries(fragments, total_counts), weights)


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop near-duplicate examples, whose rare words would otherwise all look discriminative.

    An example is a duplicate if at least two of its six MinHash values match those of earlier
    examples with the same label.
    """

    def compute_minhash(texts: pa.Array) -> pa.Array:
        hashes, bounds = WordBatch.normalized(texts).shingle_hashes(5)
        min_hashes = np.full((6, len(texts)), ~np.uint64(0))
        text_ids = batches.get_segment_ids(bounds)
        for i, row in enumerate(min_hashes):
            np.minimum.at(row, text_ids, hashes * np.uint64(2_003**i))
        return pa.array(min_hashes.view(np.int64).T.tolist(), pa.list_(pa.int64()))

    signatures = batches.map_chunks(F.col("text"), compute_minhash, "array<long>")
    seen, unique_draws = set(), []
    for draw, label, signature in sorted(
        sample.select("draw", "label", signatures).collect()
    ):
        hash_keys = {(label, *indexed_hash) for indexed_hash in enumerate(signature)}
        if len(hash_keys & seen) < 2:
            unique_draws.append([draw])
        seen |= hash_keys
    unique_draws_df = create_local_dataframe(
        sample.sparkSession, unique_draws, "draw long"
    )
    return sample.join(F.broadcast(unique_draws_df), "draw", "left_semi")


def _count_fragments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return words and stems with their counts by fold and label. Words count once per example."""
    count_cols = [f"cell_{i}" for i in range(2 * _N_FOLDS)]

    def count_words(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            remaining_cell_ids = batch["cell"].to_numpy()
            for texts in batches.iter_chunks(batch["text"], _CHUNK_BYTES):
                cell_ids, remaining_cell_ids = np.split(
                    remaining_cell_ids, [len(texts)]
                )
                words = WordBatch.normalized(texts)
                encoded = words.flat.dictionary_encode()
                counts = np.zeros((len(count_cols), len(encoded.dictionary)), np.int64)
                text_word_pairs = pc.unique(
                    batches.get_segment_ids(words.bounds) << 32
                    | encoded.indices.to_numpy()
                )
                text_ids, word_ids = np.divmod(text_word_pairs.to_numpy(), 1 << 32)
                np.add.at(counts, (cell_ids[text_ids], word_ids), 1)
                yield pa.record_batch(
                    [encoded.dictionary, *counts], ["word", *count_cols]
                )

    padded_word = F.concat(F.lit(_WORD_BOUNDARY), "word", F.lit(_WORD_BOUNDARY))
    stems = (
        F.when(F.length("word") > n, padded_word.substr(1, len(_WORD_BOUNDARY) + n))
        for n in _STEM_CHARS
    )
    fragment_counts = (
        examples.select((F.col("fold") * 2 + F.col("label")).alias("cell"), "text")
        .mapInArrow(
            count_words,
            ", ".join(["word string", *(f"{name} long" for name in count_cols)]),
        )
        .withColumn(
            "fragment", F.explode(F.array(padded_word.substr(1, _ENTRY_CHARS), *stems))
        )
        .dropna()
        .groupBy("fragment")
        .agg(
            F.array(*map(F.sum, count_cols)).alias("counts"),
            sum(map(F.sum, count_cols[1::2])).alias("toxic"),
            sum(map(F.sum, count_cols[::2])).alias("ordinary"),
        )
    )
    fragment_counts = materialize(fragment_counts, "fragments")
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    is_toxic_candidate = (toxic >= _MIN_USES) & (toxic > ordinary)
    ordinary_words = fragment_counts.where(
        ~is_toxic_candidate & F.col("fragment").endswith(_WORD_BOUNDARY)
    )
    selected = (
        fragment_counts.where(is_toxic_candidate)
        .orderBy(toxic.desc(), "fragment")
        .limit(_MAX_FRAGMENTS)
    )
    selected = selected.union(
        ordinary_words.orderBy(ordinary.desc(), "fragment").limit(_MAX_FRAGMENTS)
    )
    table = selected.toArrow().sort_by("fragment")
    counts = table["counts"].combine_chunks().flatten().to_numpy()
    return table["fragment"].to_numpy(), counts.reshape(-1, _N_FOLDS, 2)


def _train_dictionaries(
    fragments: np.ndarray, counts: np.ndarray
) -> CompressionDictionaries:
    order = np.argsort(-counts.sum(axis=1), kind="stable")
    fragments, (ordinary, toxic) = fragments[order], counts[order].T
    is_toxic = (toxic >= _MIN_USES) & (toxic >= _MIN_RATIO * ordinary)
    # A single non-toxic occurrence may be a quotation, and must not cancel out a toxic stem.
    return CompressionDictionaries.train(
        fragments[is_toxic], fragments[~is_toxic & (ordinary > 1)]
    )


def _train_dictionary_content(fragments: Sequence[str]) -> bytes:
    """Concatenate all fragments if they fit a dictionary, else let zstandard select segments."""
    samples = [
        "".join(fragments[start : start + 16]).encode()
        for start in range(0, len(fragments), 16)
    ]
    if sum(map(len, samples)) > DICTIONARY_BYTES:
        samples = [
            zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=64, d=6).as_bytes()
        ]
    # zstandard finds no match in a dictionary's last eight bytes, and prefers later matches.
    return b"".join([b"\n", *reversed(samples), b"\n" * 8])


def _build_features(evidence: np.ndarray) -> np.ndarray:
    """Build the features: intercept, log length (to control for chance hits) and log hit counts."""
    n_words, hits = evidence[:, 0], evidence[:, 1:]
    exposure = np.log1p(n_words) * (hits[:, 0] > 0)
    return np.column_stack([np.ones(len(evidence)), exposure, np.log1p(hits)])


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.2
) -> np.ndarray:
    """Fit weights by damped Newton steps, with L2 regularization towards a 5% base rate."""
    prior = np.zeros(features.shape[1])
    prior[0] = -3.0
    weights = prior.copy()
    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (labels - predicted) - penalty * (weights - prior)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(features @ step).max(initial=0) / 4)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
