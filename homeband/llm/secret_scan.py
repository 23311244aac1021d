"""Secret detection with three fixed regexes and a conditional random field (CRF) that tags what they miss.

The tagger uses token shape, context word and document-level features. Scanning is a single pass over the texts with
no shuffle.
"""

import re
import string
from dataclasses import dataclass
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeband.llm import secret_examples
from homeband.llm.batches import (
    Tokens,
    map_texts,
    matches_regex,
    segment_sums,
    to_utf8_buffer,
)
from homeband.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainModel
from homeband.llm.frames import bounded_sample, unique_column_name, expand_struct
from homeband.llm.spans import mask_spans
from homeband.session import releasing_scratch, staged

# Maps kind to (regex, minimum length). The minimum applies to the last capture group, or else to the whole match.
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
TAGGED = "tagged"

# Word class patterns, in priority order.
_WORD_CLASSES = (
    "^(?:eyJ|" + "|".join(secret_examples.TOKEN_PREFIXES) + ").{12}",
    r"(?i)^[a-z_-]*(?:password|passwd|passphrase|pwd|secret|token|key|credentials?|auth)$",
    r"^(?:Bearer|Basic)$",
    r"(?i)^(?:[a-z_]+_)?(?:checksum|commit|digest|etag|hash|id|md5|revision|sha[0-9]*|uuid|version)$",
    r"(?i)^(?:none|null|true|false|x+|redacted|example|value)$",
    r"^is$",
)
_LENGTH_BINS = (2, 4, 6, 8, 12, 16, 24, 40)
_CHAR_TRANSITION_BINS = (1, 2, 3, 5, 9)
_TEMPLATE_SIZE = 1024
_NUM_TEMPLATES = 12
_PASSAGE_WORDS = 12
_EXAMPLE_SCHEMA = (
    "made array<struct<text: string, secrets: array<struct<start: int, end: int>>>>"
)
_SPAN_SCHEMA = "spans array<struct<kind: string, start: int, end: int, base: boolean>>"


@dataclass(frozen=True)
class SecretTagger:
    """A fitted CRF sequence tagger. Tokens are words and punctuation marks other than ``_-+/``."""

    model: ChainModel

    @classmethod
    def fit(
        cls, examples: DataFrame, max_examples: int = 3000, seed: int = 42
    ) -> "SecretTagger":
        """Fit on at most ``max_examples`` short passages.

        ``examples`` must have a ``text`` column and a ``secrets`` array of start and end offsets.
        """
        sample = bounded_sample(
            examples.filter("text IS NOT NULL"), max_examples, ["text"], seed
        )
        passages = sample.select("text", "secrets").toArrow().sort_by("text")
        texts = passages["text"].combine_chunks()
        tokens = _tokenize(texts)
        starts = _to_code_point_offsets(texts, tokens.starts, tokens.owners)
        tags = np.full(len(starts), OUTSIDE)
        for lo, hi, secrets in zip(
            tokens.bounds, tokens.bounds[1:], passages["secrets"].to_pylist()
        ):
            for secret in secrets or ():
                begin, end = lo + np.searchsorted(
                    starts[lo:hi], [secret["start"], secret["end"]]
                )
                tags[begin:end] = np.where(
                    np.arange(begin, end) == begin, BEGIN, INSIDE
                )
        return cls(
            ChainModel.fit(
                _features(tokens), tags, tokens.bounds, _NUM_TEMPLATES * _TEMPLATE_SIZE
            )
        )

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, examples: int = 3000, seed: int = 42
    ) -> "SecretTagger":
        """Fit without labels by injecting synthetic secrets into passages from at most ``examples`` documents.

        A small corpus is oversampled, and an empty one falls back to random words.
        """
        spark = docs.sparkSession
        with releasing_scratch(spark):
            sample = bounded_sample(
                docs.select("text").filter("text IS NOT NULL"), examples, ["text"], seed
            )
            source_texts = staged(
                sample.union(spark.range(1, numPartitions=1).select(F.lit("")))
            )
            generate = partial(
                _generate_examples, max(1, examples // source_texts.count()), seed
            )
            generated = map_texts(F.col("text"), generate, _EXAMPLE_SCHEMA)
            return cls.fit(
                staged(expand_struct(source_texts, generated).select(F.inline("made"))),
                examples,
                seed,
            )

    def tag(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """Return (text index, start, end) for each run of secret tokens on the Viterbi path."""
        tokens = _tokenize(texts)
        tags = self.model.decode(_features(tokens), tokens.bounds)
        text_indices = tokens.owners
        is_secret = tags != OUTSIDE
        continues_span = np.zeros(len(tags) + 1, bool)
        continues_span[1:-1] = (
            is_secret[:-1]
            & (tags[1:] == INSIDE)
            & (text_indices[1:] == text_indices[:-1])
        )
        first_tokens = np.flatnonzero(is_secret & ~continues_span[:-1])
        last_tokens = np.flatnonzero(is_secret & ~continues_span[1:])
        starts, ends = _to_code_point_offsets(
            texts,
            np.stack([tokens.starts[first_tokens], tokens.ends[last_tokens]]),
            text_indices[first_tokens],
        )
        return list(
            zip(text_indices[first_tokens].tolist(), starts.tolist(), ends.tolist())
        )


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Add a ``spans`` column with the secrets found in each row's text, scanned without truncation.

    Every ``BASE_PATTERNS`` match is reported in full and flagged as ``base``; the tagger adds spans that those matches
    do not fully cover. Spans are sorted by start, with ties broken by the order of the kinds. Null or empty text yields
    no spans. Rows are processed independently, so duplicates are preserved and empty input gives empty output. Other
    columns, including nulls, pass through; an existing ``spans`` column is overwritten.
    """
    return expand_struct(
        docs, map_texts(F.col("text"), partial(_scan_secrets, tagger), _SPAN_SCHEMA)
    )


def mask_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Replace secrets with placeholders such as ``[HEX]``. Only ``text`` changes, and null text stays null."""
    temp_col = unique_column_name(docs, "found")
    scanned = docs.withColumn(
        temp_col, map_texts(F.col("text"), partial(_scan_secrets, tagger), _SPAN_SCHEMA)
    )
    return scanned.withColumn(
        "text", mask_spans(F.col("text"), F.col(temp_col).spans)
    ).drop(temp_col)


def _base_spans(text: str) -> list[tuple[str, int, int, bool]]:
    return [
        (kind, *match.span(), True)
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.re.groups]) >= min_length
    ]


def _scan_secrets(tagger: SecretTagger, texts: pa.Array) -> dict[str, list]:
    match_mask = matches_regex(
        texts, "|".join(f"(?:{pattern})" for pattern, _ in BASE_PATTERNS.values())
    )
    spans_by_text = [
        _base_spans(text.as_py()) if has_match else []
        for text, has_match in zip(texts, match_mask)
    ]
    # A text has no more code points than bytes, so its byte range gives it a disjoint slice of one shared mask.
    data, offsets = to_utf8_buffer(texts)
    covered = np.zeros(len(data), bool)
    for offset, spans in zip(offsets, spans_by_text):
        for _, start, end, _ in spans:
            covered[offset + start : offset + end] = True
    for text_index, start, end in tagger.tag(texts):
        if not covered[offsets[text_index] + start : offsets[text_index] + end].all():
            spans_by_text[text_index].append((TAGGED, start, end, False))
    return {
        "spans": [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]
    }


def _generate_examples(each: int, seed: int, texts: pa.Array) -> dict[str, list]:
    examples_by_text = []
    for text in texts.to_pylist():
        words = text.split()
        random = Random(f"{seed} {text}")
        examples = []
        for _ in range(each):
            start = random.randint(0, max(0, len(words) - _PASSAGE_WORDS))
            passage = words[start : start + _PASSAGE_WORDS]
            # An existing secret would be mislabelled as a negative, and very long words would bloat the example.
            is_usable = len(
                joined := " ".join(passage)
            ) <= 20 * _PASSAGE_WORDS and not _base_spans(joined)
            examples.append(
                secret_examples.generate_example(passage if is_usable else [], random)
            )
        examples_by_text.append(examples)
    return {"made": examples_by_text}


def _byte_table(*groups: str) -> np.ndarray:
    """Build a lookup table from each byte value to the 1-based index of its character group, or 0 if it has none."""
    table = np.zeros(256, np.int8)
    for group_index, group in enumerate(groups, start=1):
        table[list(group.encode())] = group_index
    return table


def _tokenize(texts: pa.Array) -> Tokens:
    return Tokens.split(texts, _byte_table(string.punctuation, "_-+/") == 1)


def _to_code_point_offsets(
    texts: pa.Array, byte_offsets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the concatenated UTF-8 buffer to code point offsets within each text."""
    data, offsets = to_utf8_buffer(texts)
    continuations = np.flatnonzero(data >> 6 == 2)
    text_starts = offsets[text_indices]
    return (
        byte_offsets
        - text_starts
        - (
            np.searchsorted(continuations, byte_offsets)
            - np.searchsorted(continuations, text_starts)
        )
    )


def _orthographic_features(vocabulary: pa.Array) -> list[np.ndarray]:
    """Return each distinct token's character class bitmask, length bin, class transition count bin and word class."""
    data, offsets = to_utf8_buffer(vocabulary)
    char_classes = _byte_table(
        string.ascii_lowercase, string.ascii_uppercase, string.digits, "_-+/"
    )[data]
    shape = np.bitwise_or.reduceat(
        1 << char_classes, offsets[:-1]
    ) + 32 * matches_regex(vocabulary, "^[0-9a-f-]+$")
    char_classes[data > 127] = 1
    transitions = np.diff(char_classes, prepend=0) != 0
    transitions[offsets[:-1]] = False
    punct_ids = _byte_table(*string.punctuation)[data[offsets[:-1]]] * (
        np.diff(offsets) == 1
    )
    class_masks = [matches_regex(vocabulary, pattern) for pattern in _WORD_CLASSES]
    word_class = np.select(
        class_masks,
        range(1, len(class_masks) + 1),
        np.where(punct_ids > 0, punct_ids + len(class_masks), 0),
    )
    length_bin = np.digitize(np.diff(offsets), _LENGTH_BINS)
    transition_bin = np.digitize(
        segment_sums(transitions, offsets), _CHAR_TRANSITION_BINS
    )
    return [
        feature.astype(np.int16)
        for feature in (shape, length_bin, transition_bin, word_class)
    ]


def _features(tokens: Tokens) -> np.ndarray:
    """Return a matrix of feature indices, with one row per feature template and one column per token."""
    shape, length_bin, transition_bin, word_class = (
        feature[tokens.ids] for feature in _orthographic_features(tokens.vocabulary)
    )
    text_indices = tokens.owners
    position = np.arange(len(tokens.ids))
    n_before = position - tokens.bounds[text_indices]
    n_after = tokens.bounds[text_indices + 1] - position - 1

    def at_offset(offset: int, feature: np.ndarray) -> np.ndarray:
        return np.roll(feature, -offset) * (
            n_after >= offset if offset > 0 else n_before >= -offset
        )

    no_space_before = (tokens.starts == np.roll(tokens.ends, 1)) & (n_before > 0)
    is_punct = word_class > len(_WORD_CLASSES)
    last_word_index = np.maximum.accumulate(
        np.where(~is_punct | (n_before == 0), position, 0)
    )
    prev_word_class = at_offset(-1, word_class[last_word_index])
    coarse_shape = np.where(is_punct, len(_CHAR_TRANSITION_BINS) + 1, transition_bin)
    punct_ratio = segment_sums(is_punct, tokens.bounds) / np.maximum(tokens.counts, 1)
    has_secret_keyword = segment_sums(word_class == 2, tokens.bounds) > 0
    doc_type = (2 * np.digitize(punct_ratio, (0.3, 0.5)) + has_secret_keyword).astype(
        np.int16
    )[text_indices]
    templates = [
        16 * shape + length_bin,
        16 * coarse_shape + length_bin,
        4 * word_class + 2 * no_space_before + at_offset(1, no_space_before),
        8 * prev_word_class + coarse_shape,
        8 * doc_type + coarse_shape,
        16 * at_offset(-1, word_class) + 2 * coarse_shape + no_space_before,
        16 * at_offset(1, word_class)
        + 2 * coarse_shape
        + at_offset(1, no_space_before),
        8 * at_offset(-2, word_class) + coarse_shape,
        8 * at_offset(-3, word_class) + coarse_shape,
        16 * word_class + 2 * at_offset(-1, coarse_shape) + no_space_before,
        16 * word_class
        + 2 * at_offset(1, coarse_shape)
        + at_offset(1, no_space_before),
        16 * at_offset(-2, coarse_shape)
        + 2 * coarse_shape
        + (no_space_before & at_offset(-1, no_space_before)),
    ]
    return (
        np.stack(templates, dtype=np.int16)
        + _TEMPLATE_SIZE * np.arange(_NUM_TEMPLATES, dtype=np.int16)[:, None]
    )
