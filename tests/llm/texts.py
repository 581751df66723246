"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
import string

from tests.builders import make_df

DOCS_SCHEMA = "doc_id long, text string, lang string"
FUNCTION_WORDS = ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for"]
_SYLLABLES = ["ka", "re", "mi", "to", "su", "né", "lo", "pa", "di", "ven", "or", "sha"]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "words",
        "score",
        "kept",
        "fingerprint",
        "identity",
        "leaks",
        "pool",
        "ids",
        "host",
    ),
    *(
        "label",
        "held_out",
        "content",
        "outline",
        "n_words",
        "root",
        "draw",
        "status",
        "rule",
    ),
]


def prose(seed, n_words=120):
    """Generate sentences of function words and pseudowords, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word(position):
        if rng.random() < 0.35:
            return rng.choices(FUNCTION_WORDS, range(10, 0, -1))[0]
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4)))
        return {0: pseudoword.capitalize(), 11: f"{pseudoword}."}.get(
            position % 12, pseudoword
        )

    return " ".join(map(generate_word, range(n_words)))


# Nulls, blank texts, unusual whitespace and Unicode, a very long text, duplicate texts and rows.
EDGE_CASE_ROWS = [
    (900, None, "en"),
    (901, "", None),
    (902, " \t\n\r\x0b\x0c", "en"),
    (903, "One", "en"),
    (
        904,
        "É\u00a0x\u2028y  Ünï\tİ\x00 😀 e\u0301 <|endoftext|> it's 12,5%!\n\n#1 #1\n#1 #1",
        "fr",
    ),
    (905, prose("long", 200_000), "en"),
    (906, "x" * 5_000, "en"),
    (907, prose("twin"), None),
    (908, prose("twin"), "en"),
    (908, prose("twin"), "en"),
    (None, prose("nameless"), "en"),
    (None, None, None),
]


def make_documents(*texts):
    """Build a DataFrame of English documents with sequential IDs starting at 0."""
    return make_df(DOCS_SCHEMA, [(i, text, "en") for i, text in enumerate(texts)])


def add_conflicting_columns(df):
    """Add columns whose names collide with those the operators use internally."""
    names = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.selectExpr("*", *(f"'{name}' AS {name}" for name in names))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return split_words((text or "").translate(lowercase_table))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
