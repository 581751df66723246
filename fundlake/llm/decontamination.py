"""Benchmark decontamination using the SimHash of sliding windows as long as each benchmark item.

A window matches an item if their fingerprints lie within a Hamming radius and their weighted
shingle similarity meets a threshold. Multi-index hashing finds every item within the radius
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). The corpus is
never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm import batches
from fundlake.llm.words import WordBatch, bit_blocks, simhash
from fundlake.operators.joins import lookup_join
from fundlake.session import materialize

_LEAKS_SCHEMA = "array<struct<item_id:long, start:long, n_words:long, distance:long, similarity:double>>"
_INTEGER_FIELDS = [
    (name, pa.int64()) for name in ("item_id", "start", "n_words", "distance")
]
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([*_INTEGER_FIELDS, ("similarity", pa.float64())])
)
_BLOCKS = bit_blocks(5)
# Each item is indexed under block values with up to this many bits flipped. Any remaining flips
# are applied at probe time, so a wider radius does not increase the broadcast size.
_INDEXED_BIT_FLIPS = 2
_PREFILTER_BITS = 24
_PROBED_TOGETHER, _HELD_TOGETHER = 4096, 1 << 21
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a document window to a benchmark item.

    Copies that differ only in case, whitespace or punctuation are always found. The default radius
    has over 99.5% recall at a similarity of 0.8, and higher recall for more similar windows.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_distance: int = 19
    # Maximum shingles plus index entries per broadcast. A larger benchmark takes more passes.
    index_size: int = 4_000_000

    @cached_property
    def flips(self) -> list[np.ndarray]:
        """Per-block bit-flip masks applied when indexing an item."""
        return _build_bit_flip_masks(
            min(self.max_distance // len(_BLOCKS), _INDEXED_BIT_FLIPS)
        )

    @cached_property
    def probes(self) -> list[np.ndarray]:
        """Per-block bit-flip masks applied when probing. With ``flips``, they cover every match."""
        return _build_bit_flip_masks(
            max(self.max_distance // len(_BLOCKS) - _INDEXED_BIT_FLIPS, 0)
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` (sorted by position) for each input row.

    A leak is the most similar window for an ``item_id``, with ties going to the earliest window.
    ``start`` and ``n_words`` count alphanumeric words, ``distance`` is the Hamming distance, and
    ``similarity`` is the weighted Jaccard index of the shingles. Shingles shared by many items are
    down-weighted, so benchmark boilerplate alone does not flag a document.

    Null texts and texts without words never match, in either input. An item shorter than one
    shingle matches only a document with exactly the same words. Duplicate documents are preserved,
    duplicate items count once, and ids may be null. An empty benchmark flags no documents. Other
    columns are ignored.
    """
    leaks_df = _with_leaks(docs.select("doc_id", "text"), benchmark, config)
    return leaks_df.select(
        "row.doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving all input columns."""
    return (
        _with_leaks(docs, benchmark, config).where(F.size("leaks") == 0).select("row.*")
    )


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    shingles: list[int]
    weights: dict[int, float]

    def similarity(self, window: list[int]) -> float:
        """Return the weighted multiset Jaccard index. Shingles not in the item have weight 1."""
        item_counts = Counter(self.shingles)
        window_counts = Counter(window)
        intersection_weight, union_weight = (
            sum(n * self.weights.get(shingle, 1.0) for shingle, n in counts.items())
            for counts in (item_counts & window_counts, item_counts | window_counts)
        )
        return intersection_weight / union_weight


class _BenchmarkIndex:
    """Index of benchmark items, keyed by length and bit-flipped fingerprint blocks."""

    def __init__(self, items: list[_BenchmarkItem], config: MatchConfig) -> None:
        self.items, self.matching = items, config
        lengths = np.array([len(item.shingles) for item in items])
        self.lengths = np.unique(lengths).tolist()
        self.hashes = np.concatenate([item.shingles for item in items]).view(np.uint64)
        offsets = batches.prefix_sums(lengths)
        self.prints = simhash(self.hashes, offsets[:-1], offsets[1:])
        block_keys = _iter_block_keys(lengths, self.prints)
        keys = np.hstack(
            [base[:, None] ^ flips for base, flips in zip(block_keys, config.flips)]
        )
        order = np.argsort(keys, axis=None)
        self.keys = keys.take(order)
        self.key_items = (order // keys.shape[1]).astype(np.int32)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each text."""
        words = WordBatch.normalized(texts)
        hashes, offsets = words.shingle_hashes(self.matching.shingle_words)
        n_words = np.diff(words.bounds)
        n_shingles = np.diff(offsets)
        leaks: list[dict] = [{} for _ in range(len(texts))]
        candidates = (
            self._within_radius(hashes, *batch)
            for batch in self._windows(hashes, offsets)
        )
        for start, end, item_idx, distance in sorted(chain.from_iterable(candidates)):
            item = self.items[item_idx]
            similarity = item.similarity(hashes[start:end].view(np.int64).tolist())
            text_idx = np.searchsorted(offsets, start, "right") - 1
            best_match = leaks[text_idx].get(
                item_idx, [self.matching.min_similarity - _ROUNDING_TOLERANCE]
            )
            if similarity > best_match[-1]:
                span = (
                    start - offsets[text_idx],
                    end - start + n_words[text_idx] - n_shingles[text_idx],
                )
                leaks[text_idx][item_idx] = (item.item_id, *span, distance, similarity)
        return pa.array(
            [list(matches.values()) for matches in leaks], _LEAKS_ARROW_TYPE
        )

    def _within_radius(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        lengths: np.ndarray,
    ) -> set[tuple[int, ...]]:
        """Find windows within the Hamming radius of an item of their target length.

        Returns tuples of start, end, item index and distance.
        """
        fingerprints = simhash(hashes, starts, ends)
        candidates = set()
        blocks = zip(_iter_block_keys(lengths, fingerprints), self.matching.probes)
        for keys in (base ^ probe for base, probes in blocks for probe in probes):
            hit_starts = np.searchsorted(self.keys, keys)
            n_items = np.searchsorted(self.keys, keys, "right") - hit_starts
            for batch_start in range(0, len(keys), _PROBED_TOGETHER):
                batch = slice(batch_start, batch_start + _PROBED_TOGETHER)
                window_idx = batch_start + batches.get_segment_ids(
                    batches.prefix_sums(n_items[batch])
                )
                item_idx = self.key_items[
                    batches.concat_ranges(hit_starts[batch], n_items[batch])
                ]
                distance = np.bitwise_count(
                    fingerprints[window_idx] ^ self.prints[item_idx]
                )
                mask = distance <= self.matching.max_distance
                columns = (
                    starts[window_idx[mask]],
                    ends[window_idx[mask]],
                    item_idx[mask],
                    distance[mask],
                )
                candidates.update(zip(*(column.tolist() for column in columns)))
        return candidates

    def _windows(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of sliding windows as start, end and item length.

        A text shorter than the item is a single window. A window's similarity cannot exceed the
        fraction of its shingles that occur in the benchmark. Windows where that fraction is below
        the threshold would fail verification, so they are pruned early.
        """
        cum_hits = batches.prefix_sums(self._seen[hashes >> (64 - _PREFILTER_BITS)])
        threshold = self.matching.min_similarity - _ROUNDING_TOLERANCE
        sizes = np.diff(offsets)
        hits_per_text, windows = np.diff(cum_hits[offsets]), []
        for length in self.lengths:
            widths = np.minimum(sizes, length)
            counts = np.where(
                (sizes > 0) & (hits_per_text >= threshold * widths),
                sizes - widths + 1,
                0,
            )
            starts = batches.concat_ranges(offsets[:-1], counts)
            ends = starts + np.repeat(widths, counts)
            is_candidate = cum_hits[ends] - cum_hits[starts] >= threshold * (
                ends - starts
            )
            windows.append(
                np.stack([starts, ends, np.full_like(starts, length)])[:, is_candidate]
            )
            if (
                length == self.lengths[-1]
                or sum(chunk.size for chunk in windows) > _HELD_TOGETHER
            ):
                yield np.hstack(windows)
                windows = []

    @cached_property
    def _seen(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes >> (64 - _PREFILTER_BITS)] = True
        return prefilter


def _build_bit_flip_masks(max_flips: int) -> list[np.ndarray]:
    """Return all masks with at most ``max_flips`` bits set, for each block."""
    bit_values = [[1 << bit for bit in range(len(block))] for block in _BLOCKS]
    flip_counts = range(max_flips + 1)
    return [
        np.array([sum(c) for n in flip_counts for c in combinations(bits, n)])
        for bits in bit_values
    ]


def _iter_block_keys(
    lengths: np.ndarray, fingerprints: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield per-block keys packing item length, block index and block bits, from high to low."""
    for block_idx, block in enumerate(_BLOCKS):
        bits = (fingerprints >> block.start) & ((1 << len(block)) - 1)
        yield lengths << 20 | block_idx << 16 | bits.astype(np.int64)


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``leaks``."""
    df = docs.select(
        F.struct("*").alias("row"), F.array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    for shard_idx, items in enumerate(
        _iter_index_shards(_build_weighted_items(benchmark, config), config)
    ):
        # Materialize between passes so executors hold only one index in memory at a time.
        df = materialize(df, "leaks") if shard_idx else df
        index = batches.broadcast_with_class(
            docs.sparkSession, _BenchmarkIndex(items, config)
        )
        df = df.withColumn(
            "leaks", F.concat("leaks", _search(index, F.col("row.text")))
        )
    keyed_by_start = F.transform(
        "leaks", lambda leak: F.struct(leak["start"], leak.alias("leak"))
    )
    return df.withColumn("leaks", F.sort_array(keyed_by_start)["leak"])


def _search(index: Broadcast[_BenchmarkIndex], text: Column) -> Column:
    sanitized_text = batches.sanitize_text(text)
    return batches.map_chunks(
        sanitized_text, lambda texts: index.value.search(texts), _LEAKS_SCHEMA
    )


def _build_weighted_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's ``shingles``, each with the number of distinct items containing it."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = WordBatch.normalized(texts).shingle_hashes(
            config.shingle_words
        )
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    hashes = batches.map_chunks(batches.sanitize_text(), hash_shingles, "array<long>")
    items_df = benchmark.select(F.col("item_id").cast("long"), hashes.alias("hashes"))
    # Hash before the shuffle so it runs once per item rather than once per shingle.
    items_df = items_df.withColumn("content", F.xxhash64("hashes")).distinct()
    shingles_df = items_df.select(
        "item_id", "content", F.explode("hashes").alias("hash")
    )
    frequencies_df = shingles_df.groupBy("hash").agg(
        F.count_distinct("content").alias("n_items")
    )
    grouped_by_item = lookup_join(shingles_df, frequencies_df, ["hash"]).groupBy(
        "item_id", "content"
    )
    weighted_df = grouped_by_item.agg(
        F.collect_list(F.struct("hash", "n_items")).alias("shingles")
    )
    return materialize(weighted_df.drop("content"), "benchmark")


def _iter_index_shards(
    items_df: DataFrame, config: MatchConfig
) -> Iterator[list[_BenchmarkItem]]:
    """Yield items in shards bounded by ``index_size``. An item's rarest shingles have weight 1."""
    shard = []
    shard_size = 0
    entries_per_item = sum(map(len, config.flips))
    for item_id, shingles in items_df.toLocalIterator():
        if shard and shard_size + entries_per_item + len(shingles) > config.index_size:
            yield shard
            shard, shard_size = [], 0
        min_freq = min(freq for _, freq in shingles)
        weights = {
            shingle: min_freq / freq for shingle, freq in shingles if freq > min_freq
        }
        shard.append(
            _BenchmarkItem(item_id, sorted(shingle for shingle, _ in shingles), weights)
        )
        shard_size += entries_per_item + len(shingles)
    if shard:
        yield shard
