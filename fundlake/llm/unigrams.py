"""Unigram language model: corpus-wide word counts and text log probabilities.

The vocabulary grows with the corpus, so it is kept in a DataFrame. Only the most frequent words are
broadcast. Rare words are looked up with a join, which therefore has no skewed keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm import batches
from fundlake.llm.words import WordBatch
from fundlake.session import materialize

SMOOTHING = 0.1
# Together with n_frequent, this bounds the broadcast size. Longer words go through the join.
_MAX_FREQUENT_BYTES = 32


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model over ASCII-lowercased words, plus one end-of-text token per text."""

    counts: DataFrame
    # The most frequent words and their log counts, with a trailing 0 for all other words.
    frequent: Broadcast[tuple[pa.Array, np.ndarray]]
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def count(cls, docs: DataFrame, n_frequent: int = 1 << 19) -> UnigramModel:
        """Build a model by counting the tokens in the ``text`` column."""
        texts = docs.select(batches.sanitize_text())
        partial_counts = texts.mapInArrow(_count_tokens, "word string, n long")
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
        )
        n_end_tokens = F.sum(F.when(F.col("word") == "", F.col("n")))
        totals = counts.agg(n_end_tokens, F.sum("n"), F.count("*")).first()
        short_words = counts.where(F.octet_length("word") <= _MAX_FREQUENT_BYTES)
        frequent = short_words.where(
            F.col("n") > _find_count_cutoff(short_words, n_frequent)
        ).toArrow()
        log_counts = np.append(np.log10(frequent["n"].to_numpy() + SMOOTHING), 0)
        broadcast_vocab = batches.broadcast_with_class(
            docs.sparkSession, (frequent["word"].combine_chunks(), log_counts)
        )
        return cls(counts, broadcast_vocab, *(n or 0 for n in totals))

    def tally(self, text: Column) -> Column:
        """Sum the log counts of a text's frequent words and list the rest for :meth:`score`."""
        broadcast_vocab = self.frequent

        def tally_chunk(texts: pa.Array) -> pa.Array:
            words, (frequent, log_counts) = (
                WordBatch.split(pc.ascii_lower(texts)),
                broadcast_vocab.value,
            )
            vocab_indices = pc.index_in(words.flat, frequent).fill_null(-1).to_numpy()
            sums = np.bincount(
                batches.get_segment_ids(words.bounds),
                log_counts[vocab_indices],
                len(texts),
            )
            rare_bounds = batches.prefix_sums(vocab_indices < 0)[words.bounds]
            return batches.to_struct_array(
                n_words=np.diff(words.bounds),
                log_counts=sums.astype(np.float64),
                rare=pa.ListArray.from_arrays(
                    rare_bounds, words.flat.filter(vocab_indices < 0)
                ),
            )

        return_schema = "n_words long, log_counts double, rare array<string>"
        return batches.map_chunks(
            batches.sanitize_text(text),
            tally_chunk,
            return_schema,
            batches.LARGE_CHUNK_BYTES,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` and ``base_score``, computed from the ``tally`` column.

        ``df`` is read twice and must have a unique ``row_id``.
        """
        rare_word_stats = (
            df.select("row_id", F.explode("tally.rare").alias("word"))
            .join(self.counts, "word")
            .groupBy("row_id")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(F.log10(F.col("n") + SMOOTHING)).alias("sum"),
            )
        )
        n_tokens = F.col("tally.n_words") + 1
        n_unknown = F.size("tally.rare") - F.zeroifnull("n_found")
        log_counts = F.col("tally.log_counts") + F.zeroifnull("sum")
        log_counts += n_unknown * math.log10(SMOOTHING) + math.log10(
            self.n_texts + SMOOTHING
        )
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        return df.join(rare_word_stats, "row_id", "left").select(
            *df.columns,
            n_tokens.alias("n_tokens"),
            (n_tokens - n_unknown - int(not self.n_texts)).alias("n_known"),
            (log_counts - n_tokens * log_total).alias("base_score"),
        )


def _count_tokens(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts per chunk. The empty string is the end-of-text token."""
    for batch in arriving:
        yield pa.record_batch({"word": [""], "n": [len(batch)]})
        for texts in batches.iter_chunks(batch[0], batches.LARGE_CHUNK_BYTES):
            word_counts = WordBatch.split(pc.ascii_lower(texts)).flat.value_counts()
            yield pa.record_batch(word_counts.flatten(), ["word", "n"])


def _find_count_cutoff(counts: DataFrame, n_words: int) -> int:
    """Find a count that at most ``n_words`` words exceed, using a histogram of up to 256 bins."""
    bins = (
        counts.groupBy(F.floor(4 * F.log2("n"))).agg(F.max("n"), F.count("*")).collect()
    )
    for _, max_count, bin_size in sorted(bins, reverse=True):
        n_words -= bin_size
        if n_words < 0:
            return max_count
    return 0
