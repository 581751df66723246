"""Allowing and blocking URLs by host and path rules, with built-in functions only.

Each URL is expanded into the expressions that a rule for it could have. These meet the rules in an
equi-join on 32 bits of their SHA-256, so a list of any size costs a few look-ups per URL.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.joins import lookup_join

VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if
    the URL's path starts with its own. The longest rule wins, then the longer host, then "block".
    Without one, the rule is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and fits no rule. A rule's null
    path is empty; rules without a host or a known verdict are ignored. Rows that repeat an id and
    URL give one row, and ids may be null. An empty table gives no rows. Other columns are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    rules = _hash_rules(rules)
    url = F.col("url")
    urls = pages.select(
        "page_id",
        url,
        extract_url_host(url).alias("host"),
        extract_url_path(url).alias("path"),
    )
    expanded = (
        urls.withColumn("expression", F.explode_outer(_build_lookup_keys(rules)))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("prefix", _short_prefix(F.col("digest")))
    )
    confirmed = F.when(F.col("digest") == F.col("rule_digest"), F.col("ranked"))
    decided = (
        lookup_join(
            expanded,
            rules.select("prefix", "rule_digest", "ranked"),
            ["prefix"],
            "left",
        )
        .groupBy(*urls.columns)
        .agg(F.max(confirmed).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return decided.select("page_id", "host", "path", "winner.rule", verdict)


def _hash_rules(rules: DataFrame) -> DataFrame:
    """The usable rules with their digests, and a struct that orders them by precedence."""
    host = _ascii_lower(F.col("host")).alias("host")
    path = F.coalesce("path", F.lit("")).alias("path")
    usable = (
        rules.select(host, path, "verdict")
        .where(F.col("host").rlike(r"^[^/]+\z") & F.col("path").rlike(r"^(/|\z)"))
        .where(F.col("verdict").isin(*VERDICTS))
        .distinct()
    )
    rule = F.concat("host", "path")
    return usable.withColumns(
        {
            "prefix": _short_prefix(F.sha2(rule, 256)),
            "rule_digest": F.sha2(rule, 256),
            "ranked": F.struct(
                F.length(rule), F.length("host"), "verdict", rule.alias("rule")
            ),
        }
    )


def _build_lookup_keys(rules: DataFrame) -> Column:
    """Each suffix of ``host`` joined to each prefix of ``path``.

    Only the lengths that some rule has are cut, so a very long URL is as cheap as any. These lists
    of lengths are no longer than the longest rule.
    """
    ends_folder = F.col("path").endswith("/")
    shapes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.when(ends_folder, F.length("path"))),
        F.collect_set(F.when(~ends_folder, F.length("path"))),
    ).first()
    n_labels, folder_ends, other_ends = (
        F.lit(sorted(n)).cast("array<int>") for n in shapes
    )

    host, path = F.col("host"), F.col("path")
    cuts = F.concat(
        F.filter(folder_ends, lambda end: F.substring(path, end, 1) == "/"),
        F.filter(other_ends, lambda end: end <= F.length(path)),
    )
    prefixes = F.transform(cuts, lambda end: F.left(path, end))
    suffixes = F.transform(
        n_labels, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    )

    def with_prefixes(suffix: Column) -> Column:
        return F.transform(prefixes, lambda prefix: F.concat(suffix, prefix))

    return F.flatten(F.transform(F.array_distinct(suffixes), with_prefixes))


def _short_prefix(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
