"""String expressions for null tokens, fund keys and file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent null in the source files.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_TOKENS_WITH_DIGITS = tuple(token for token in NULL_TOKENS if re.search("[0-9]", token))

KEY_WIDTH = 14


def null_if_token(text: Column) -> Column:
    """Replace values that exactly match one of ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def digits_only(text: Column) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def zero_pad(text: Column, width: int = KEY_WIDTH) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, this never truncates longer values."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def is_valid_key(key: Column, width: int = KEY_WIDTH) -> Column:
    """Return whether a padded key has exactly ``width`` characters and is not all zeros."""
    return (F.length(key) == width) & (key != "0" * width)


def clean_key(text: Column, width: int = KEY_WIDTH) -> Column:
    """Normalize a tax id to zero-padded digits; null if it is invalid.

    Null tokens are excluded explicitly because some of them, such as ``1.#IND``, contain a digit.
    """
    key = zero_pad(digits_only(text), width)
    return F.when(is_valid_key(key, width) & ~text.isin(*_TOKENS_WITH_DIGITS), key)


def name_matches(name: Column, pattern: str) -> Column:
    """Match a file name against a glob pattern, where ``*`` matches anything except a slash."""
    return name.rlike("^" + "[^/]*".join(map(re.escape, pattern.split("*"))) + r"\z")
