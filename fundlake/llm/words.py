"""Tokenization, shingling and SimHash fingerprints for texts in an Arrow array."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fundlake.llm.batches import prefix_sums, concat_ranges, get_bytes_and_offsets

# Same seed as Spark's xxhash64, so shingle hashes match inside and outside the JVM.
HASH_SEED = 42
_LANE_MASK = np.uint64(1 << 32 | 1)


@dataclass(frozen=True)
class WordBatch:
    """Tokenized texts. The words of text ``i`` are ``flat[bounds[i] : bounds[i + 1]]``."""

    flat: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace, without normalization."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        flat = tokens.flatten()
        is_nonempty = pc.binary_length(flat).to_numpy() > 0
        bounds = prefix_sums(is_nonempty)[tokens.offsets.to_numpy()]
        return cls(flat if is_nonempty.all() else flat.filter(is_nonempty), bounds)

    @classmethod
    def normalized(cls, texts: pa.Array) -> WordBatch:
        """Split texts into lowercase alphanumeric words, for punctuation-insensitive matching."""
        cleaned = pc.replace_substring_regex(texts, r"[^\pL\pM\pN \n]+", " ")
        return cls.split(pc.utf8_lower(cleaned))

    def repeats_previous(self) -> np.ndarray:
        """Return a mask of the words that equal the previous word in the same text."""
        repeats = np.zeros(len(self.flat) + 1, bool)
        repeats[1:-1] = pc.equal(self.flat[1:], self.flat[:-1]).to_numpy(False)
        repeats[self.bounds] = False
        return repeats[:-1]

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the XXH64 of each shingle of ``width`` space-joined words, and per-text offsets.

        A text with fewer words yields a single shingle; a text with no words yields none.
        """
        n_words = np.diff(self.bounds)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        starts = concat_ranges(self.bounds[:-1], n_shingles)
        ends = starts + np.repeat(np.minimum(n_words, width), n_shingles)
        buffer, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(self.flat, "", " ")
        )
        data = buffer.tobytes()
        digest = xxhash.xxh64_intdigest
        spans = zip(offsets[starts].data, (offsets[ends] - 1).data)
        hashes = (digest(data[start:end], HASH_SEED) for start, end in spans)
        return np.fromiter(hashes, np.uint64, len(starts)), prefix_sums(n_shingles)


def simhash(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the SimHash of each span of ``hashes``: the bits set in more than half of them.

    Bit counts are differences of prefix sums, so overlapping spans cost nothing extra. Each 64-bit
    sum packs the counters for two bits, one per 32-bit lane.
    """
    thresholds = ((ends - starts) // 2).astype(np.uint32).repeat(2)
    cumulative_counts = np.zeros(len(hashes) + 1, np.uint64)
    fingerprints = np.zeros(len(starts), np.uint64)
    for bit in range(32):
        np.cumsum((hashes >> bit) & _LANE_MASK, out=cumulative_counts[1:])
        bit_counts = (cumulative_counts[ends] - cumulative_counts[starts]).view(
            np.uint32
        )
        fingerprints |= (bit_counts > thresholds).astype(np.uint32).view(
            np.uint64
        ) << bit
    return fingerprints


def bit_blocks(n_blocks: int) -> list[range]:
    """Split the 64 bits of a fingerprint into ``n_blocks`` ranges of nearly equal length."""
    return [
        range(64 * i // n_blocks, 64 * (i + 1) // n_blocks) for i in range(n_blocks)
    ]


class WordCache:
    """Memoizes an expensive per-word function, caching up to ``max_bytes`` of words and results.

    A full cache stops accepting entries; the frequent words are already cached by then.
    """

    def __init__(
        self,
        function: Callable[[str], Any],
        returns: pa.DataType,
        max_bytes: int = 48 << 20,
    ) -> None:
        self._function = function
        self._max_bytes = max_bytes
        self._words = pa.chunked_array([], pa.string())
        self._results = pa.array([], returns)

    def apply(self, words: pa.Array) -> pa.Array:
        """Return the function's result for each word, computing only the cache misses."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        match_indices = pc.index_in(self._words, distinct).combine_chunks()
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct)), hit_indices)
        new_words = distinct.take(miss_indices)
        new_results = self._compute(new_words)
        results = pa.concat_arrays(
            [self._results.filter(match_indices.is_valid()), *new_results]
        )
        if self._words.nbytes + self._results.nbytes < self._max_bytes:
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._results = pa.concat_arrays([self._results, *new_results])
        result_indices = np.empty(len(distinct), np.int32)
        result_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(distinct)
        )
        return results.take(result_indices[encoded.indices.to_numpy()])

    def _compute(self, words: pa.Array, chunk_size: int = 10_000) -> list[pa.Array]:
        chunks = (
            words[start : start + chunk_size].to_numpy(False)
            for start in range(0, len(words), chunk_size)
        )
        return [
            pa.array(list(map(self._function, chunk)), self._results.type)
            for chunk in chunks
        ]
