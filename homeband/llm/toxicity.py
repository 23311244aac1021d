"""Toxicity scoring with a weighted lexicon, matched against normalized text by an Aho-Corasick automaton.

A text's density is its total match weight per word, excluding matches inside exception phrases. The lexicon can be
supplied, or learned from labelled documents by counting terms in Spark. Scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from homeband.llm.batches import Tokens, map_texts, slice_by_bytes
from homeband.llm.folding import Folding
from homeband.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    get_valid_labels,
    expand_struct,
)
from homeband.session import releasing_scratch, staged

# Common phrases in which a potentially insulting word is harmless.
ALLOWED_PHRASES = (
    "class clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

STEM_LENGTHS = range(3, 9)
SMOOTHING_WORDS = 100

_MIN_EVIDENCE = 15.0
_MIN_WEIGHT = 0.3
_MIN_MERIT_RATIO = 0.1
_MIN_CLEAN_OCCURRENCES = 3
_TERMS_PER_TEXT = 5
_MASS_SCALE = 1_000_000
_DENSITY_STEPS = 2000
_TERM_STATS_SCHEMA = (
    "term string, toxic bigint, clean bigint, toxic_mass bigint, clean_mass bigint"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier based on a ``lexicon`` of weighted words and phrases. A trailing ``*`` matches any suffix.

    The score is a logistic function of the square root of the density, with the given ``slope`` and ``intercept``. The
    defaults suit weights around 1: two such matches in a hundred words, or one in a sentence, are classified as toxic.
    """

    lexicon: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES
    slope: float = 50.0
    intercept: float = -4.4

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        exceptions: Sequence[str] = ALLOWED_PHRASES,
        max_labelled: int = 50_000,
        max_entries: int = 50_000,
        seed: int = 42,
    ) -> "ToxicityModel":
        """Learn up to ``max_entries`` words and stems from at most ``max_labelled`` ids with a ``toxic`` label.

        Words typical of clean text are excluded from stem statistics; up to ``max_entries`` of them that match a stem
        are added to ``exceptions``. Null ids and null or conflicting labels are ignored, and texts are deduplicated.
        If either class is missing, as with empty inputs, the lexicon is empty and no text is classified as toxic.
        """
        fold = Folding.standard()
        normalized = map_texts(
            F.col("text"),
            partial(_normalize_texts, fold),
            "folded string, n_words bigint",
        )
        with releasing_scratch(docs.sparkSession):
            sampled_labels = staged(
                bounded_sample(
                    get_valid_labels(labels, "toxic"), max_labelled, ["doc_id"], seed
                )
            )
            texts = (
                docs.select("doc_id", "text")
                .join(broadcast_if_small(sampled_labels), "doc_id")
                .drop("doc_id")
            )
            examples = staged(expand_struct(texts.distinct(), normalized).drop("text"))
            word_counts = dict(examples.groupBy("label").sum("n_words").collect())
            if not (word_counts.get(0) and word_counts.get(1)):
                return cls({}, exceptions)
            word_stats = staged(
                _sum_by_term(examples.mapInArrow(_count_words, _TERM_STATS_SCHEMA))
            )
            is_benign = (F.col("clean") >= _MIN_CLEAN_OCCURRENCES) & (
                F.col("clean_mass") > F.col("toxic_mass")
            )
            candidates = _select_discriminative_terms(
                word_stats.filter(~is_benign),
                word_counts[1] / (word_counts[0] + word_counts[1]),
                max_entries,
            )
            lexicon = _prune_candidate_terms(
                examples.filter("label = 1"), _drop_redundant_stems(candidates), fold
            )
            allowed_words = _find_words_matching_stems(
                word_stats.filter(is_benign), lexicon, max_entries
            )
            return cls(lexicon, (*exceptions, *allowed_words))._calibrated(examples)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (from 0 to 1), ``predicted``, ``density`` and the matched ``terms`` to every row.

        Only ``text`` is scored, without truncation; null or empty text has density 0. When several entries match at
        the same position, the highest weight is used. A score of exactly 0.5 is toxic. Duplicate rows are preserved,
        and empty input gives empty output. Other columns, null or not, pass through unless named like an output column.
        """
        matched_df = expand_struct(docs, self._matches(F.col("text")))
        score = 1 / (1 + F.exp(-self.intercept - self.slope * F.sqrt("density")))
        return matched_df.withColumn("score", score).withColumn(
            "predicted", (F.col("score") >= 0.5).cast("int")
        )

    def _matches(self, text: Column) -> Column:
        fold = Folding.standard()
        entries = sorted(
            ((weight, term) for term, weight in self.lexicon.items() if weight > 0)
        )
        terms = _build_automaton(
            {_build_pattern(fold, term): (weight, term) for weight, term in entries}
        )
        exceptions = _build_automaton(
            {_build_pattern(fold, phrase): phrase for phrase in self.exceptions}
        )
        return map_texts(
            text,
            partial(_score_matches, fold, terms, exceptions),
            "density double, terms array<string>",
        )

    def _calibrated(self, examples: DataFrame) -> "ToxicityModel":
        """Return the model calibrated by Platt scaling, using Newton's method on a histogram of the densities."""
        if not self.lexicon:
            return self
        sqrt_density = (
            F.round(F.sqrt(self._matches(F.col("folded")).density) * _DENSITY_STEPS)
            / _DENSITY_STEPS
        )
        histogram = (
            examples.select("label", sqrt_density.alias("root"))
            .groupBy("label", "root")
            .count()
        )
        label, sqrt_density, count = np.array(sorted(histogram.collect())).T
        num_toxic = count[label == 1].sum()
        num_clean = count[label == 0].sum()
        target = np.where(
            label == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
        )
        inputs = np.stack([sqrt_density, np.ones_like(sqrt_density)])
        coefficients = np.zeros(2)
        for _ in range(100):
            probability = (1 + np.tanh(coefficients @ inputs / 2)) / 2
            hessian = (
                inputs * count * probability * (1 - probability)
            ) @ inputs.T + 1e-9 * np.eye(2)
            coefficients += 0.5 * np.linalg.solve(
                hessian, inputs @ (count * (target - probability))
            )
        return replace(
            self, slope=float(coefficients[0]), intercept=float(coefficients[1])
        )


def _build_pattern(fold: Folding, entry: str) -> str:
    """Build the pattern to search for in normalized text. The surrounding spaces anchor it to word boundaries."""
    return fold(entry)[:-1] if entry.endswith("*") else fold(entry)


def _build_automaton(values: Mapping[str, object]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, value in values.items():
        if pattern.strip():
            automaton.add_word(pattern, (len(pattern), value))
    automaton.make_automaton()
    return automaton


def _iter_matches(
    automaton: ahocorasick.Automaton, normalized: str
) -> Iterator[tuple[int, int, object]]:
    """Yield ``(start, end, value)`` for every match, including overlapping ones."""
    for last_index, (length, value) in (
        automaton.iter(normalized) if len(automaton) else ()
    ):
        yield last_index + 1 - length, last_index + 1, value


def _normalize_texts(fold: Folding, texts: pa.Array) -> dict[str, list]:
    normalized = list(map(fold, texts.to_pylist()))
    return {
        "folded": normalized,
        "n_words": [text.count(" ") - 1 for text in normalized],
    }


def _score_matches(
    fold: Folding,
    terms: ahocorasick.Automaton,
    exceptions: ahocorasick.Automaton,
    texts: pa.Array,
) -> dict[str, list]:
    result = {"density": [], "terms": []}
    for normalized in map(fold, texts.to_pylist()):
        matches, allowed_mask = list(_iter_matches(terms, normalized)), bytearray(
            len(normalized)
        )
        for start, end, _ in _iter_matches(exceptions, normalized) if matches else ():
            allowed_mask[start:end] = b"\x01" * (end - start)
        best_matches = dict(
            sorted(
                (start, entry)
                for start, end, entry in matches
                if not all(allowed_mask[start:end])
            )
        )
        num_words = normalized.count(" ") - 1
        result["density"].append(
            sum(weight for weight, _ in best_matches.values())
            / (num_words + SMOOTHING_WORDS)
        )
        result["terms"].append(sorted({term for _, term in best_matches.values()}))
    return result


def _sum_by_term(term_stats: DataFrame) -> DataFrame:
    return term_stats.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in term_stats.columns[1:])
    )


def _stems(word: str) -> Column:
    stems = (
        F.when(F.length(word) >= size, F.concat(F.left(word, F.lit(size)), F.lit("*")))
        for size in STEM_LENGTHS
    )
    return F.array_compact(F.array(*stems))


def _find_words_matching_stems(
    word_stats: DataFrame, lexicon: Mapping[str, float], limit: int
) -> list[str]:
    """Return up to ``limit`` words that match a lexicon stem, most frequent in clean text first."""
    matched_df = word_stats.filter(
        F.exists(_stems("term"), lambda stem: stem.isin(list(lexicon)))
    )
    return [row.term for row in matched_df.orderBy(F.desc("clean"), "term").take(limit)]


def _select_discriminative_terms(
    word_stats: DataFrame, toxic_share: float, limit: int
) -> list[Row]:
    """Return the top ``limit`` words and stems by ``merit``. ``toxic_share`` is the fraction of words in toxic texts.

    Evidence is the likelihood-ratio (G-test) statistic of a term's counts. Its ``weight``, at most 1, measures how much
    more density it would contribute to toxic texts than to clean ones. ``merit`` is the product of the two.
    """
    terms = word_stats.union(
        _sum_by_term(word_stats.withColumn("term", F.explode(_stems("term"))))
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def g_test_term(observed: Column, expected_share: float) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / (toxic + clean) / expected_share),
        ).otherwise(0.0)

    evidence = g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share)
    weight = F.expr("(toxic_mass - clean_mass) / (toxic_mass + clean_mass)")
    significant_df = terms.filter((weight >= _MIN_WEIGHT) & (evidence >= _MIN_EVIDENCE))
    scored_df = significant_df.select(
        "term", weight.alias("weight"), (weight * evidence).alias("merit")
    )
    return scored_df.orderBy(F.desc("merit"), "term").take(limit)


def _drop_redundant_stems(candidates: Sequence[Row]) -> list[Row]:
    """Drop stems that score no higher than a term they cover, since they add no toxicity signal."""
    max_covered_merit = {}
    for row in candidates:
        for stem in {f"{row.term.rstrip('*')[:length]}*" for length in STEM_LENGTHS} - {
            row.term
        }:
            max_covered_merit[stem] = max(max_covered_merit.get(stem, 0.0), row.merit)
    return [
        row for row in candidates if row.merit > max_covered_merit.get(row.term, 0.0)
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word statistics for each batch of examples. Counts are document frequencies: once per word and text."""
    for batch in batches:
        yield from _merge_counts(
            [
                _compute_word_stats(batch[row_slice])
                for row_slice in slice_by_bytes(batch["folded"])
            ]
        ).to_batches()


def _compute_word_stats(examples: pa.RecordBatch) -> pa.Table:
    """Compute per-word counts and masses. Masses are densities scaled to integers, so sums are order-independent."""
    tokens = Tokens.split(examples["folded"])
    pairs, _ = np.unique(tokens.ids * len(examples) + tokens.owners, return_counts=True)
    word_ids, doc_idx = np.divmod(pairs, len(examples))
    toxic = examples["label"].to_numpy()[doc_idx]
    mass = 1 + _MASS_SCALE // (tokens.counts[doc_idx] + SMOOTHING_WORDS)
    stats = {
        "toxic": toxic,
        "clean": 1 - toxic,
        "toxic_mass": toxic * mass,
        "clean_mass": (1 - toxic) * mass,
    }
    sums = {
        name: np.bincount(word_ids, values).astype(np.int64)
        for name, values in stats.items()
    }
    return pa.table({"term": tokens.vocabulary.cast(pa.string()), **sums})


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    key, *count_cols = tables[0].column_names
    sums = (
        pa.concat_tables(tables)
        .group_by(key, use_threads=False)
        .aggregate([(name, "sum") for name in count_cols])
    )
    return sums.select([key, *(f"{name}_sum" for name in count_cols)]).rename_columns(
        [key, *count_cols]
    )


def _prune_candidate_terms(
    toxic_df: DataFrame, candidates: Sequence[Row], fold: Folding
) -> dict[str, float]:
    """Return the weights of the candidates that are among the top matches in at least one toxic text.

    This drops words that only co-occur with stronger terms, such as the other words of a heavily duplicated text.
    """
    # Break ties in merit by the longest pattern, which is the most specific.
    ranked = {
        _build_pattern(fold, row.term): (
            row.merit,
            len(_build_pattern(fold, row.term)),
            row.term,
        )
        for row in candidates
    }
    top_terms = map_texts(
        F.col("folded"),
        partial(_best_terms, _build_automaton(ranked)),
        "terms array<string>",
    )
    selected = {
        term
        for (term,) in expand_struct(toxic_df, top_terms)
        .select(F.explode("terms"))
        .distinct()
        .collect()
    }
    return {row.term: row.weight for row in candidates if row.term in selected}


def _best_terms(candidates: ahocorasick.Automaton, texts: pa.Array) -> dict[str, list]:
    terms_per_text = []
    for normalized in texts.to_pylist():
        best_per_word = dict(
            sorted(
                (start, entry)
                for start, _, entry in _iter_matches(candidates, normalized)
            )
        )
        top_matches = sorted(set(best_per_word.values()), reverse=True)[
            :_TERMS_PER_TEXT
        ]
        terms_per_text.append(
            [
                term
                for merit, _, term in top_matches
                if merit >= _MIN_MERIT_RATIO * top_matches[0][0]
            ]
        )
    return {"terms": terms_per_text}
