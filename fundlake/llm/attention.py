"""A single-layer causal self-attention network, small enough to train and run inside a task.

It predicts the class of the next subword. Within a class, subword probabilities follow their
training frequencies, so probabilities sum to 1 over the whole vocabulary at the cost of a small
softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from fundlake.llm.batches import get_segment_ids, prefix_sums, concat_ranges

# Attention scores are clipped to this magnitude so their exponentials fit in float32.
_MAX_ATTENTION_SCORE = 30.0


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters for model size, training and sliding-window scoring."""

    context: int = 16  # Window length in subwords.
    overlap: int = (
        4  # Context-only subwords at the start of each window after the first.
    )
    width: int = 16
    n_classes: int = 32
    n_embeddings: int = (
        1024  # Half are reserved for the most frequent subwords; half are shared.
    )
    batch_windows: int = 128
    learning_rate: float = 0.02

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context:
            raise ValueError("the overlap must be shorter than the context")

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """The shape of each field of :class:`Weights`."""
        square = (self.width, self.width)
        outputs = [(self.n_classes, self.width), (self.n_classes, 1)]
        return [
            (self.n_embeddings, self.width),
            square,
            (self.context,) * 2,
            square,
            *outputs,
        ]

    def unpack(self, parameters: np.ndarray) -> Weights:
        """Return the weight matrices as views of a flat parameter vector."""
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in self.shapes])[:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self.shapes))
        )


class Weights(NamedTuple):
    """Model weights. With one head, the query/key and value/output projections are each fused."""

    embedding: np.ndarray
    query_key: np.ndarray
    position_bias: np.ndarray
    value: np.ndarray
    class_weight: np.ndarray
    class_bias: np.ndarray


class _Activations(NamedTuple):
    inputs: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    class_odds: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Parameters and three lookup tables indexed by subword id. The last id is BOS/EOS."""

    architecture: Architecture
    parameters: np.ndarray
    embedding_of: np.ndarray
    class_of: np.ndarray
    log10_within_class: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, architecture: Architecture
    ) -> AttentionModel:
        """Initialize a model close to the smoothed unigram distribution of ``counts``."""
        probs = (counts + 0.1) / (counts + 0.1).sum()
        by_frequency = np.argsort(-counts, kind="stable")
        rank = np.argsort(by_frequency)
        n_reserved = architecture.n_embeddings // 2
        class_of = _equal_mass_classes(probs[by_frequency], architecture.n_classes)[
            rank
        ]
        class_probs = np.bincount(class_of, probs, architecture.n_classes)

        n_parameters = sum(map(math.prod, architecture.shapes))
        parameters = (
            np.random.default_rng(0).normal(0, 0.1, n_parameters).astype(np.float32)
        )
        weights = architecture.unpack(parameters)
        weights.class_bias[:, 0] = np.log(np.maximum(class_probs, 1e-12))
        positions = np.arange(architecture.context)
        weights.position_bias[:] = -0.5 * np.abs(positions[:, None] - 1 - positions)
        embedding_of = np.where(rank < n_reserved, rank, n_reserved + rank % n_reserved)
        within_class = np.log10(probs / class_probs[class_of])
        return cls(architecture, parameters, embedding_of, class_of, within_class)

    def trained_on(self, ids: np.ndarray, offsets: np.ndarray) -> AttentionModel:
        """Return a copy trained with Adam for one epoch over all subwords and EOS tokens."""
        arch = self.architecture
        tokens = self._with_ends(ids, offsets)
        starts = np.random.default_rng(0).permutation(
            np.arange(0, len(tokens) - 1, arch.context)
        )
        parameters = self.parameters.copy()
        weights = arch.unpack(parameters)
        momentum = np.zeros_like(parameters)
        variance = np.zeros_like(parameters)
        for step, batch_start in enumerate(
            range(0, len(starts), arch.batch_windows), 1
        ):
            positions = starts[
                batch_start : batch_start + arch.batch_windows, None
            ] + np.arange(arch.context + 1)
            gradient = self.gradient(weights, tokens.take(positions, mode="wrap"))
            # The epsilon terms keep unused embeddings' moments from decaying into slow subnormals.
            momentum += 0.1 * (gradient - momentum + 1e-20)
            variance += 0.01 * (gradient * gradient - variance + 1e-12)
            step_size = arch.learning_rate * (1 - batch_start / len(starts))
            step_size *= math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            parameters -= step_size * momentum / np.sqrt(variance)
        return replace(self, parameters=parameters)

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its EOS token.

        A text's windows overlap, and each subword is scored in the first window that contains it.
        """
        arch = self.architecture
        tokens = self._with_ends(ids, offsets)
        offsets = offsets + np.arange(len(offsets))
        starts = offsets[:-1]
        ends = offsets[1:]
        stride = arch.context - arch.overlap
        n_extra = np.maximum(0, -((starts + arch.context - ends) // stride))
        text_idx = get_segment_ids(prefix_sums(n_extra))
        extra_starts = (
            starts[text_idx] + concat_ranges(np.ones_like(n_extra), n_extra) * stride
        )

        encoded = self.embedding_of.take(tokens), self.class_of.take(tokens)
        first_log_probs = self._log10_classes(*encoded, starts, ends, 0)
        extra_log_probs = self._log10_classes(
            *encoded, extra_starts, ends[text_idx], arch.overlap
        )
        within_class = np.add.reduceat(self.log10_within_class.take(tokens), starts + 1)
        return (
            within_class
            + first_log_probs
            + np.bincount(text_idx, extra_log_probs, len(starts))
        )

    def gradient(self, weights: Weights, windows: np.ndarray) -> np.ndarray:
        """Return the flattened gradient of the mean next-token loss over ``windows``."""
        input_ids = self.embedding_of.take(windows[:, :-1])
        inputs, queries, attention, attended, hidden, d_logits = _forward(
            weights, input_ids
        )
        d_logits /= d_logits.sum(axis=0) * input_ids.size
        d_logits.ravel()[_get_flat_indices(self.class_of.take(windows[:, 1:]))] -= (
            1 / input_ids.size
        )

        d_hidden = (d_logits.T @ weights.class_weight) * (1 - hidden * hidden)
        d_attended = (d_hidden @ weights.value.T).reshape(inputs.shape)
        d_scores = (d_attended @ inputs.mT.copy()) * attention
        d_scores -= attention * _row_sums(d_scores)
        d_queries = _flatten_batch(d_scores @ inputs)
        d_inputs = d_hidden + d_queries @ weights.query_key.T
        d_inputs += _flatten_batch(attention.mT @ d_attended)
        d_inputs += _flatten_batch(d_scores.mT @ queries)

        flat_indices = np.arange(weights.embedding.size).reshape(
            weights.embedding.shape
        )
        d_embedding = np.zeros(flat_indices.size, d_inputs.dtype)
        np.add.at(
            d_embedding, flat_indices.take(input_ids, axis=0).ravel(), d_inputs.ravel()
        )
        gradients = Weights(
            embedding=d_embedding,
            query_key=_flatten_batch(inputs).T @ d_queries,
            position_bias=d_scores.sum(axis=0),
            value=attended.T @ d_hidden,
            class_weight=d_logits @ hidden,
            class_bias=d_logits.sum(axis=1),
        )
        return np.concatenate(gradients, axis=None)

    def _log10_classes(
        self,
        input_ids: np.ndarray,
        classes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        skip: int,
    ) -> np.ndarray:
        """Sum class log10 probabilities per window, from ``skip`` up to the end of its text."""
        arch = self.architecture
        weights = self.architecture.unpack(self.parameters)
        log_probs = np.empty(len(starts))
        for batch_start in range(0, len(starts), arch.batch_windows):
            batch = slice(batch_start, batch_start + arch.batch_windows)
            positions = starts[batch, None] + np.arange(arch.context)
            exp_logits = _forward(
                weights, input_ids.take(positions, mode="clip"), skip
            ).class_odds
            targets = positions[:, skip:] + 1
            probs = exp_logits.take(
                _get_flat_indices(classes.take(targets, mode="clip"))
            ) / exp_logits.sum(axis=0)
            target_mask = targets <= ends[batch, None]
            log_probs[batch] = np.vecdot(
                np.log10(probs).reshape(targets.shape), target_mask
            )
        return log_probs

    def _with_ends(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.insert(ids.astype(np.intp), offsets, len(self.class_of) - 1)


def _forward(weights: Weights, input_ids: np.ndarray, skip: int = 0) -> _Activations:
    """Run the forward pass. The first ``skip`` positions of each window are context only."""
    inputs = weights.embedding.take(input_ids, axis=0)
    query_inputs = np.ascontiguousarray(inputs[:, skip:])
    queries = (_flatten_batch(query_inputs) @ weights.query_key).reshape(
        query_inputs.shape
    )
    attention = queries @ inputs.mT.copy()
    np.exp(
        attention.clip(-_MAX_ATTENTION_SCORE, _MAX_ATTENTION_SCORE, out=attention),
        out=attention,
    )
    attention *= np.exp(weights.position_bias[skip:]) * np.tri(
        *attention.shape[1:], skip, bool
    )
    attention /= _row_sums(attention)
    attended = _flatten_batch(attention @ inputs)
    hidden = attended @ weights.value
    hidden += _flatten_batch(query_inputs)
    logits = weights.class_weight @ np.tanh(hidden, out=hidden).T
    logits += weights.class_bias
    return _Activations(
        inputs, queries, attention, attended, hidden, np.exp(logits, out=logits)
    )


def _get_flat_indices(classes: np.ndarray) -> np.ndarray:
    """Return the index of each target class in a flattened (class, position) array."""
    return classes.ravel() * classes.size + np.arange(classes.size)


def _flatten_batch(batch: np.ndarray) -> np.ndarray:
    return batch.reshape(-1, batch.shape[-1])


def _row_sums(batch: np.ndarray) -> np.ndarray:
    """Broadcast each row's sum across the row. For short rows matmul is faster than a reduction."""
    return (
        _flatten_batch(batch) @ np.ones((batch.shape[-1],) * 2, batch.dtype)
    ).reshape(batch.shape)


def _equal_mass_classes(descending_probs: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin consecutive ids so each class gets an equal share of the remaining probability mass."""
    cdf = np.concatenate([[0], np.cumsum(descending_probs)])
    classes = np.zeros(len(descending_probs), np.intp)
    start = 0
    for label in range(1, n_classes):
        threshold = cdf[start] + (cdf[-1] - cdf[start]) / (n_classes - label + 1)
        start = min(max(start + 1, np.searchsorted(cdf, threshold)), len(classes))
        classes[start:] = label
    return classes
