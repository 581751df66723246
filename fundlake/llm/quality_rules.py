"""Rule-based quality filtering of per-language outliers, using only built-in Spark functions.

Prose in a given language has a stable distribution of character classes and common words. Menus,
tables, all-caps text and symbol noise deviate from it. Reference histograms for each language are
built from the corpus itself, and documents are compared with them by Jensen-Shannon distance.
Row-level expressions reduce each text to a compact profile, so evaluating it shuffles no text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.joins import filter_new_keys, lookup_join
from fundlake.session import materialize

_SPACE = r"\x20\x09-\x0D"
# Character classes: lowercase or caseless letters plus whitespace, uppercase letters, digits, and
# prose punctuation. All other characters fall into an implicit final class.
CHARACTER_CLASSES = (
    rf"\p{{Ll}}{_SPACE}\p{{Lo}}\p{{Lm}}\p{{M}}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:?'"()¿、。，\p{Pd}\p{Pi}\p{Pf}""",
)
_SYMBOLS = "#*$%&|<>"
# Total weight each document distributes over its words, regardless of length. Integer weights keep
# the sums independent of aggregation order.
_VOTE_SCALE = 10**7


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 (identical histograms) to 1 (disjoint)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.23
    max_word_distance: float = 0.28
    # Common words are a language's most frequent short words. These are function words, whose
    # frequency does not depend on the topic.
    n_common_words: int = 10
    common_word_chars: int = 4
    # Minimum number of documents passing the base rules for a language to get reference histograms.
    min_reference_docs: int = 10


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules on documents with ``doc_id``, ``text`` and ``lang`` columns.

    Returns one row per input row, with ``doc_id`` and:

    - ``n_words`` (split on ASCII whitespace), their total ``word_chars``, ``n_symbols``,
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
      covered by trigrams that occur more than once);
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``kept``: the base rules pass and both histograms are close to the language's references;
    - ``character_distance`` and ``word_distance`` to those references.

    The distance thresholds are widened by the expected sampling noise, which is larger for short
    texts. If the language is null or too rare to have references, the distances are null and only
    the base rules apply. A null or empty text has no words and fails. Duplicate rows and null ids
    are preserved, empty input returns no rows, and other columns are ignored.
    """
    return _apply_rules(docs.select("doc_id", "text", "lang"), "doc_id", rules)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality_rules`, with all their columns.

    The join key is the language and a hash of the text, so ids may be duplicated or null.
    """
    content_key = F.struct("lang", F.md5("text").alias("text")).alias("content")
    rejected = _apply_rules(
        docs.select(content_key, "text", "lang"), "content", rules
    ).where(~F.col("kept"))
    keyed_docs = docs.select(content_key, F.struct("*").alias("row"))
    return filter_new_keys(keyed_docs, rejected, ["content"]).select("row.*")


def find_common_words(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``common_words`` per ``lang``. Documents have equal weight; ties are sorted by word."""
    tokenized = docs.where(F.col("lang").isNotNull()).select(
        "lang", _words().alias("words")
    )
    weighted = tokenized.withColumn(
        "votes", F.floor(F.try_divide(F.lit(_VOTE_SCALE), F.size("words")))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("votes"), "word")
    )
    return (
        weighted.select("lang", "votes", F.explode_outer("words").alias("word"))
        .where(F.length("word") <= rules.common_word_chars)
        .groupBy("lang", "word")
        .agg(F.sum("votes").alias("votes"))
        .withColumn("place", rank)
        .where(F.col("place") <= rules.n_common_words)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("word")).alias("common_words"))
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance (0 to 1) between two histograms; null if either is null or all zeros."""

    def divergence(p: Column, q: Column) -> Column:
        p_term, q_term = (
            x * F.zeroifnull(F.log2(F.try_divide(2 * x, p + q))) for x in (p, q)
        )
        return (p_term + q_term) / 2

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(
                    _normalize_histogram(left), _normalize_histogram(right), divergence
                )
            )
        )
    )


def _apply_rules(docs: DataFrame, key_col: str, rules: QualityRules) -> DataFrame:
    vocabulary = materialize(find_common_words(docs, rules), "common-words")
    profiles = materialize(
        _profile_documents(docs.join(vocabulary, "lang", "left"), key_col, rules),
        "profiles",
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    profiles = profiles.withColumn(
        "base_failed", (n_words < rules.min_words) | is_repetitive
    )

    def is_within_threshold(
        distance: Column, threshold: float, degrees_of_freedom: int
    ) -> Column:
        """Check the squared distance against the squared threshold plus expected sampling noise."""
        sampling_noise = F.try_divide(
            F.lit(degrees_of_freedom / (8 * math.log(2))), n_words
        )
        return F.coalesce(distance**2 <= threshold**2 + sampling_noise, F.lit(True))

    char_distance = jensen_shannon_distance(
        F.col("class_counts"), F.col("class_reference")
    )
    word_distance = jensen_shannon_distance(
        F.col("word_counts"), F.col("word_reference")
    )
    passes_rules = (
        ~F.col("base_failed")
        & is_within_threshold(
            char_distance, rules.max_character_distance, len(CHARACTER_CLASSES)
        )
        & is_within_threshold(
            word_distance, rules.max_word_distance, rules.n_common_words
        )
    )
    return lookup_join(
        profiles, _build_reference_histograms(profiles, rules), ["lang"], "left"
    ).select(
        key_col,
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        passes_rules.alias("kept"),
        char_distance.alias("character_distance"),
        word_distance.alias("word_distance"),
    )


def _build_reference_histograms(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Build the character-class and common-word reference histograms for each language.

    Each bin holds the median share, which is robust to outliers. Shares are quantized to 10,001
    values and pre-aggregated, so a language's exact medians are computed over a bounded number of
    rows regardless of its document count.
    """
    n_bins = {"class": len(CHARACTER_CLASSES) + 1, "word": rules.n_common_words + 1}
    shares = F.concat(
        *(_normalize_histogram(F.col(f"{kind}_counts")) for kind in n_bins)
    )
    share_counts = (
        profiles.where(~F.col("base_failed"))
        .select("lang", F.posexplode(shares).alias("bin", "share"))
        .groupBy("lang", "bin", F.rint(F.col("share") * 10_000).alias("share"))
        .count()
    )
    medians = [
        F.percentile(
            F.when(F.col("bin") == bin_idx, F.col("share")), 0.5, F.col("count")
        )
        for bin_idx in range(sum(n_bins.values()))
    ]
    references = share_counts.groupBy("lang").agg(
        F.sum(F.when(F.col("bin") == 0, F.col("count"))).alias("n_docs"),
        F.array(*medians[: n_bins["class"]]).alias("class_reference"),
        F.array(*medians[n_bins["class"] :]).alias("word_reference"),
    )
    return references.where(F.col("n_docs") >= rules.min_reference_docs)


def _profile_documents(docs: DataFrame, key_col: str, rules: QualityRules) -> DataFrame:
    """Compute the counts and histograms for each document.

    Spark interprets lambdas, so the per-word work runs first, without them, to benefit from codegen.
    """
    text, words = F.col("text"), F.col("words")
    # Strip each class in turn. A cheap ASCII pass first shrinks the input to the slow Unicode regexes.
    remainder_cols = ["text", *(f"rest_{i}" for i in range(len(CHARACTER_CLASSES)))]
    df = docs.withColumn("text", F.coalesce(text, F.lit(""))).withColumn(
        "words", _words()
    )
    remainder = F.regexp_replace(text, "[a-z ]+", "")
    for char_class, name in zip(CHARACTER_CLASSES, remainder_cols[1:]):
        df = df.withColumn(name, F.regexp_replace(remainder, f"[{char_class}]+", ""))
        remainder = F.col(name)

    def count_common_word(index: int) -> Column:
        other_words = F.array_remove(words, F.get("common_words", index))
        return F.zeroifnull(F.size(words) - F.array_size(other_words))

    stats = df.select(
        key_col,
        "lang",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(remainder, f"[^{_SYMBOLS}]+", ""))
        .cast("long")
        .alias("n_symbols"),
        F.array(*map(F.length, remainder_cols), F.lit(0)).alias("lengths"),
        F.array(*map(count_common_word, range(rules.n_common_words))).alias("uses"),
        F.split(text, "\n").alias("lines"),
        _build_sorted_trigrams(words).alias("windows"),
    )
    lengths = [F.col("lengths")[i] for i in range(len(remainder_cols) + 1)]
    n_other_words = (F.col("n_words") - _array_sum(F.col("uses"))).cast("int")
    return (
        _add_optimizer_barrier(stats)
        .withColumn("lines", F.filter("lines", lambda line: line.rlike(f"[^{_SPACE}]")))
        .withColumn("starts", _find_repeated_trigram_starts(F.col("windows")))
        .withColumns(
            {
                "n_dup_lines": (
                    F.size("lines") - F.size(F.array_distinct("lines"))
                ).cast("long"),
                "n_repeat_words": _count_covered_words(F.col("starts")),
                "class_counts": F.array(
                    *(before - after for before, after in pairwise(lengths))
                ),
                "word_counts": F.array_append("uses", n_other_words),
            }
        )
        .drop("lengths", "uses", "lines", "windows", "starts")
    )


def _words() -> Column:
    return F.array_remove(
        F.split(F.regexp_replace("text", r"[\x09-\x0D]", " "), " "), ""
    )


def _build_sorted_trigrams(words: Column) -> Column:
    """Return null-padded word trigrams with start positions, sorted so duplicates are adjacent."""
    size = F.size(words)
    second = F.slice(words, 2, size)
    third = F.slice(words, 3, size)
    fields = {
        "first": words,
        "second": second,
        "third": third,
        "start": F.sequence(F.lit(0), size),
    }
    return F.sort_array(
        F.arrays_zip(*(field.alias(name) for name, field in fields.items()))
    )


def _find_repeated_trigram_starts(trigrams: Column) -> Column:
    """Return the ascending start positions of all duplicates in the sorted ``trigrams``."""

    def get_starts_if_equal(left: Column, right: Column) -> Column:
        third_eq, second_eq, first_eq = (
            left[field] == right[field] for field in ("third", "second", "first")
        )
        return F.when(
            third_eq & second_eq & first_eq, F.array(left["start"], right["start"])
        )

    start_pairs = F.zip_with(
        trigrams, F.slice(trigrams, 2, F.size(trigrams)), get_starts_if_equal
    )
    return F.sort_array(F.array_distinct(F.flatten(F.array_compact(start_pairs))))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by trigrams at the ascending ``starts``, counting overlaps once."""
    next_starts = F.slice(starts, 2, F.size(starts))
    covered = F.zip_with(
        starts,
        next_starts,
        lambda start, next_start: F.least(next_start - start, F.lit(3)),
    )
    return _array_sum(covered).cast("long")


def _add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op generator so that Spark cannot inline upstream expressions into later steps."""
    return df.select(F.inline(F.array(F.struct("*"))))


def _normalize_histogram(counts: Column) -> Column:
    return F.zip_with(
        counts, F.array_repeat(_array_sum(counts), F.size(counts)), F.try_divide
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
