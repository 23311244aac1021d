"""Tokenization helpers for listing descriptions, and the fixed word lists used in text features."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that signal luxury, good condition and amenities. "high-end" never matches: hyphens separate words.
KEYWORDS = {
    "luxury": (
        "luxury",
        "premium",
        "elegant",
        "stunning",
        "beautiful",
        "custom",
        "designer",
        "gourmet",
        "exclusive",
        "high-end",
    ),
    "condition": (
        "new",
        "renovated",
        "updated",
        "modern",
        "fresh",
        "recent",
        "remodeled",
        "immaculate",
    ),
    "amenity": (
        "pool",
        "spa",
        "garage",
        "fireplace",
        "patio",
        "deck",
        "garden",
        "view",
        "waterfront",
        "gated",
    ),
}

# English contractions that are split into two tokens after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

# Words that negate the sentiment of what follows.
NEGATIONS = ("no", "not", "never")

# A run of Unicode letters, numbers and underscores. Listing a-z first lets most characters skip the slower checks.
WORD_PATTERN = r"[a-z\p{L}\p{N}_]++"


def split_contractions(words_col: str) -> Column:
    """Split each contraction in the array column ``words_col`` into two tokens."""
    has_contraction = " OR ".join(
        f"array_contains({words_col}, '{word}')" for word in CONTRACTIONS
    )
    split_sql = f"IF(word IN ({_to_sql_literals(CONTRACTIONS)}), array(left(word, 3), substr(word, 4)), array(word))"
    return F.expr(
        f"IF({has_contraction}, flatten(transform({words_col}, word -> {split_sql})), {words_col})"
    )


def filter_keywords(words_col: str, keywords: Iterable[str]) -> Column:
    """Filter the array column ``words_col`` to the words in ``keywords``."""
    return F.expr(
        f"filter({words_col}, word -> word IN ({_to_sql_literals(keywords)}))"
    )


def exclamation_count(text_col: str) -> Column:
    """Count ASCII exclamation marks, returning 0 for null."""
    return F.expr(
        f"coalesce(octet_length({text_col}) - octet_length(replace({text_col}, '!')), 0)"
    )


def _to_sql_literals(words: Iterable[str]) -> str:
    return ", ".join(f"'{word}'" for word in words)
