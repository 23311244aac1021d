"""Small test corpora. All text, including the junk text, is synthetic."""

from random import Random

from homeband.session import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"

_SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "lé",
    "mi",
    "no",
    "pu",
    "ra",
    "se",
    "tö",
    "vi",
)

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "size",
    "Score",
    "kept",
    "spans",
    "target",
    "copies",
    "n_words",
    "n_tokens",
    "anomaly",
    "length",
    "offset",
    "record",
    "draw",
    "queue",
    "mix_queue",
    "range",
    "whole",
    "node",
    "row",
    "text_key",
    "listed_id",
    "label",
    "a.b",
)


def words(word_count, seed):
    rng = Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def make_prose(word_count, seed):
    """Generate text with nine words per sentence and four sentences per line."""
    tokens = words(word_count, seed)
    sentences = [
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, word_count, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def make_junk_text(word_count, seed):
    tokens = words(word_count, seed)
    variants = (
        [f"{word}{'#$%&*'[i % 5] * 3}" for i, word in enumerate(tokens)],
        [f"{word} |" for word in tokens],
        [f"{word.upper()}!!" for word in tokens],
        [tokens[i // 25] for i in range(word_count)],
    )
    return " ".join(variants[Random(seed).randrange(4)])


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, None, *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_local_dataframe(spark, records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(result_df, *replaced_columns):
    """Return whether all conflicting columns except ``replaced_columns`` retain their original values."""
    names = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced_columns
    ]
    return set(
        result_df.select(*(f"`{name}`" for name in names)).distinct().first()
    ) == {"own"}


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "web"),
    (None, make_prose(40, 1), None),
    (5, make_prose(60, 2), "books"),
    (5, make_prose(60, 2), "books"),
    (5, make_prose(30, 3), "web"),
    (-(2**63), "\ufeff\U0001f600 İ ß\u00a0x\u2003y\x00z\x85\x1c", "é"),
    (2**63 - 1, make_prose(150_000, 4), "web"),
    (9, "x" * 20_000, ""),
]
