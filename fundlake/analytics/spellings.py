"""Entity resolution for spelling variants of manager names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.analytics.managers import has_manager
from fundlake.operators.components import connected_components
from fundlake.operators.dedup import keep_first
from fundlake.operators.joins import lookup_join
from fundlake.schemas import FUND, MANAGER
from fundlake.session import materialize

# Brazilian legal-form suffixes, as they appear after punctuation is removed.
LEGAL_FORMS = ("LTDA", "LIMITADA", "SA", "S A", "EIRELI", "ME", "EPP")
# Unrelated names this long are unlikely to differ by only one inserted or moved letter.
MIN_FUZZY_MATCH_LENGTH = 10

_UNACCENTED = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(ord("À"), ord("Ý") + 1))
}


def resolve_spellings(mentions: DataFrame) -> DataFrame:
    """Map each spelling in ``mentions`` (fund-manager pairs) to a canonical ``manager_name``.

    Spellings are equivalent if they differ only in case, accents, punctuation, spacing or legal
    form. A name is a typo of a more frequent one if it differs by one deleted, inserted, moved or
    substituted letter. Substitutions and short names could refer to a different manager, so those
    matches require both names to share a fund. ``match`` holds the match type: 'preferred' for the
    spelling with the most funds, otherwise 'format' or 'typo'.
    """
    pairs = mentions.where(has_manager(F.col(MANAGER))).select(FUND, MANAGER).distinct()
    fund_managers = materialize(
        pairs.withColumn("plain", normalize_company_name(F.col(MANAGER))), "mandates"
    )
    components = connected_components(
        _build_typo_links(fund_managers)
    ).withColumnRenamed("node", "plain")
    spellings = (
        fund_managers.groupBy(MANAGER, "plain")
        .agg(F.count("*").alias("n_funds"))
        .join(components, "plain", "left")
        .withColumn("root", F.coalesce("root", "plain"))
    )
    # Break frequency ties by length: the longest spelling retains letters, accents and legal form.
    preference = F.struct(
        -F.col("n_funds"), -F.length("plain"), -F.octet_length(F.trim(MANAGER)), MANAGER
    )
    canonical_names = spellings.groupBy("root").agg(
        F.min_by(MANAGER, preference).alias("manager_name"),
        F.min_by("plain", preference).alias("preferred_plain"),
        F.count("*").alias("n_spellings"),
    )
    match_type = (
        F.when(F.col(MANAGER) == F.col("manager_name"), "preferred")
        .when(F.col("plain") == F.col("preferred_plain"), "format")
        .otherwise("typo")
    )
    return lookup_join(spellings, canonical_names, ["root"]).select(
        MANAGER, "manager_name", match_type.alias("match"), "n_funds", "n_spellings"
    )


def normalize_company_name(name: Column) -> Column:
    """Upper-case a company name and strip accents, punctuation and legal-form suffixes."""
    unaccented = F.translate(
        F.upper(name), "".join(_UNACCENTED), "".join(_UNACCENTED.values())
    )
    cleaned = F.trim(
        F.regexp_replace(
            F.regexp_replace(unaccented, r"\p{M}", ""), r"[^\p{L}0-9]+", " "
        )
    )
    return F.regexp_replace(cleaned, f"( ({'|'.join(LEGAL_FORMS)}))+$", "")


def _build_typo_links(fund_managers: DataFrame) -> DataFrame:
    """Link each normalised name to the most frequent name that it could be a typo of.

    The blocking keys are the name and its single-letter deletions. Only the most frequent name per
    key is a candidate, which avoids enumerating all pairs. Each name links to at most one other,
    so a typo that resembles two managers does not merge them.
    """
    name, deletion_pos = F.col("plain"), F.col("gap")
    fund_counts = fund_managers.groupBy("plain").agg(
        F.count_distinct(FUND).alias("n_funds")
    )
    blocking_key = F.when(deletion_pos == 0, name).otherwise(
        F.overlay(name, F.lit(""), deletion_pos, 1)
    )
    keyed_names = (
        fund_counts.withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(name))))
        .where(
            (deletion_pos == 0) | ~F.substr(name, deletion_pos, F.lit(1)).rlike("[0-9]")
        )
        .select(
            "plain",
            "gap",
            blocking_key.alias("key"),
            F.struct(-F.col("n_funds"), -F.length(name), name).alias("rank"),
        )
    )
    top_names = keep_first(keyed_names, ["key"], ["rank", "gap"]).withColumnsRenamed(
        {"plain": "leader", "gap": "its_gap", "rank": "its_rank"}
    )
    candidates = lookup_join(keyed_names, top_names, ["key"]).where(
        name != F.col("leader")
    )
    is_ambiguous = (deletion_pos == F.col("its_gap")) | (
        F.length(name) < MIN_FUZZY_MATCH_LENGTH
    )
    best_matches = materialize(
        candidates.groupBy("plain").agg(
            F.min_by("leader", "its_rank").alias("leader"),
            F.min_by(is_ambiguous, F.struct("its_rank", "gap")).alias("is_doubtful"),
        ),
        "typos",
    )
    same_fund_matches = (
        best_matches.where("is_doubtful")
        .join(fund_managers.select("plain", FUND), "plain")
        .join(
            fund_managers.select(name.alias("leader"), FUND),
            ["leader", FUND],
            "left_semi",
        )
    )
    unambiguous_matches = best_matches.where(~F.col("is_doubtful"))
    return unambiguous_matches.select("plain", "leader").union(
        same_fund_matches.select("plain", "leader")
    )
