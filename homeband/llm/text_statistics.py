"""Per-document text statistics used by quality rules and heuristics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.llm.batches import (
    Tokens,
    map_texts,
    matches_regex,
    segment_sums,
    to_utf8_buffer,
)
from homeband.llm.frames import expand_struct

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
    "n_cluttered_words",
    "n_echoes",
)

# Added to the denominator of per-word ratios, so that a few unusual words in a short text have little effect.
SMOOTHING_WORDS = 20

# Two consecutive symbols that do not normally appear together in prose.
_CLUTTER_PATTERN = r"[!?#*$%&|<>~^=_]{2}"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` and ``text_hash`` of each row's full text, replacing columns with the same names.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts the words in 5-grams that occur more than once in the text,
    and ``n_echoes`` the words that repeat the previous word. All counts are 0 for a null or empty text.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    hashed_df = docs.withColumn("text_hash", F.xxhash64("text"))
    return expand_struct(hashed_df, map_texts(F.col("text"), measure_texts, schema))


def per_word(statistic: str) -> Column:
    """Return the ``statistic`` column divided by the smoothed word count."""
    return F.col(statistic) / (F.col("n_words") + SMOOTHING_WORDS)


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for a batch of texts."""
    words = Tokens.split(texts)
    vocabulary = words.vocabulary
    text_indices = words.owners
    vocab_bytes, vocab_offsets = to_utf8_buffer(vocabulary)
    lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    repeats_previous = (words.ids[1:] == words.ids[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(vocabulary).to_numpy()),
        "n_symbols": words.totals(
            segment_sums(np.isin(vocab_bytes, list(SYMBOLS)), vocab_offsets)
        ),
        "n_dup_lines": np.array(
            [len(text_lines) - len(set(text_lines)) for text_lines in lines]
        ),
        "n_repeat_words": segment_sums(
            _in_repeated_windows(words.ids, text_indices), words.bounds
        ),
        "n_lines": np.array([len(text_lines) for text_lines in lines]),
        "n_capital_words": words.totals(
            pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
        ),
        "n_letterless_words": words.totals(~matches_regex(vocabulary, r"[\pL\pN]")),
        "n_cluttered_words": words.totals(matches_regex(vocabulary, _CLUTTER_PATTERN)),
        "n_echoes": np.bincount(
            text_indices[1:][repeats_previous], minlength=len(texts)
        ),
    }


def _in_repeated_windows(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Flag the words in n-grams that occur more than once in their text. N-grams get exact ids, not hashes."""
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = text_indices[starts]
    radix = int(word_ids.max(initial=0)) + 1
    for shift in range(REPEAT_WINDOW):
        if ngram_ids.max(initial=0) >= np.iinfo(np.int64).max // radix:
            ngram_ids = _to_dense_ids(ngram_ids)
        ngram_ids = ngram_ids * radix + word_ids[starts + shift]
    ngram_ids = _to_dense_ids(ngram_ids)
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return is_repeated


def _to_dense_ids(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]
