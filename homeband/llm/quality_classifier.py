"""Weakly supervised document quality classifier that needs no labelled data.

Heuristic labelling functions vote on every document. Expectation-maximisation (EM) over the vote pattern counts
estimates each function's vote distribution on good and bad text (Dawid and Skene, 1979). The posteriors then serve as
soft labels for a linear model on hashed words and word shapes. Scoring is a single pass with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from homeband.llm.batches import Tokens, hash_strings, map_texts, splitmix64
from homeband.llm.frames import bounded_sample, expand_struct
from homeband.llm.text_statistics import per_word, text_statistics
from homeband.session import releasing_scratch, staged

BAD, GOOD, ABSTAIN = 0, 1, 2

_EM_STEPS = 200
_EM_TOLERANCE = 1e-9
_PSEUDO_COUNT = 1.0
_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "9"),
)


def default_labelling_functions() -> dict[str, Column]:
    """Return overlapping heuristics on ``text`` and its statistics: true for good, false for bad, null to abstain."""
    n_words = F.col("n_words")
    n_lines = F.col("n_lines")
    noise_ratio = sum(
        map(per_word, ("n_symbols", "n_capital_words", "n_cluttered_words", "n_echoes"))
    )
    n_sentences = F.regexp_count("text", F.lit(r"[.?!](?<=\p{Ll}.)(?:\s\p{Lu}|$)"))
    return {
        "too_short": F.when(n_words < 5, False),
        "symbols": F.when(per_word("n_symbols") > 0.1, False),
        "shouting": F.when(per_word("n_capital_words") > 0.3, False),
        "clutter": F.when(
            per_word("n_cluttered_words") + per_word("n_letterless_words") > 0.15, False
        ),
        "stutter": F.when(per_word("n_echoes") > 0.2, False),
        "repetition": F.when(
            (F.col("n_repeat_words") > 0.6 * n_words)
            | (F.col("n_dup_lines") > 0.6 * n_lines),
            False,
        ),
        "plain_words": F.when(
            n_words > 0, F.when(noise_ratio < 0.08, True).when(noise_ratio > 0.2, False)
        ),
        "sentences": F.when(n_sentences * 30 > n_words, True).when(
            n_sentences * 80 < n_words - 40, False
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model.

    ``prior`` holds the class priors for bad and good. ``votes[function, label, vote]`` is the probability that a
    labelling function casts a vote given the true label.
    """

    prior: np.ndarray
    votes: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run EM on the distinct vote patterns and their counts, initialised from the majority vote."""
        one_hot = np.eye(3)[patterns]
        p_good = _sigmoid(2.0 * (one_hot[:, :, GOOD] - one_hot[:, :, BAD]).sum(axis=1))
        for _ in range(_EM_STEPS):
            soft_counts = np.stack([1 - p_good, p_good]) * counts
            prior = soft_counts.sum(axis=1) + _PSEUDO_COUNT
            votes = np.einsum("tp,plv->ltv", soft_counts, one_hot) + _PSEUDO_COUNT
            model = cls(prior / prior.sum(), votes / votes.sum(axis=2, keepdims=True))
            p_good, previous = (
                _sigmoid(
                    model._prior_odds + np.einsum("plv,lv->p", one_hot, model._evidence)
                ),
                p_good,
            )
            if np.allclose(p_good, previous, rtol=0, atol=_EM_TOLERANCE):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.votes[:, :, :ABSTAIN] * self.prior[:, None]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good given its array of votes."""
        log_odds = self._prior_odds + sum(
            F.lit(row)[votes[index]]
            for index, row in enumerate(self._evidence.tolist())
        )
        return 1 / (1 + F.exp(-log_odds))

    @property
    def _prior_odds(self) -> float:
        return float(np.log(self.prior[GOOD] / self.prior[BAD]))

    @property
    def _evidence(self) -> np.ndarray:
        return np.log(self.votes[:, GOOD] / self.votes[:, BAD])


@dataclass(frozen=True)
class QualityClassifier:
    """Linear quality model with hashed feature ``weights`` and an ``intercept``.

    ``accuracies`` holds the estimated accuracy of each labelling function.
    """

    weights: np.ndarray
    intercept: float
    accuracies: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labelling_fns: Mapping[str, Column] | None = None,
        max_training_rows: int = 20_000,
        num_features: int = 1 << 16,
        seed: int = 42,
    ) -> "QualityClassifier":
        """Fit the label model on all documents, then train the scorer on at most ``max_training_rows`` of them.

        Duplicate texts all count in the label model but are deduplicated for training. Only ``text`` is read, and null
        is treated as empty. With no documents, the scorer predicts 0.5 for every text.
        """
        labelling_fns = labelling_fns or default_labelling_functions()
        texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
        votes = F.array(
            *(
                F.coalesce(vote.cast("int"), F.lit(ABSTAIN))
                for vote in labelling_fns.values()
            )
        ).alias("votes")
        # Safe to collect: there are at most 3 ** len(labelling_fns) vote patterns, regardless of corpus size.
        pattern_counts = sorted(text_statistics(texts).groupBy(votes).count().collect())
        patterns = np.array([row.votes for row in pattern_counts], np.int64).reshape(
            -1, len(labelling_fns)
        )
        label_model = LabelModel.fit(
            patterns, np.array([row["count"] for row in pattern_counts])
        )
        accuracies = dict(zip(labelling_fns, label_model.accuracies.tolist()))
        if not pattern_counts:
            return cls(np.zeros(num_features), 0.0, accuracies)

        sample_votes = text_statistics(
            bounded_sample(texts, max_training_rows, ["text"], seed)
        ).select("text", votes)
        scorer = _fit_scorer(
            sample_votes.withColumn("good", label_model.posterior(F.col("votes"))),
            num_features,
        )
        return cls(scorer.coefficients.toArray(), scorer.intercept, accuracies)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a ``score`` in [0, 1] for each row's full text, and a ``kept`` flag for ``score >= threshold``.

        Text with no words, including null, scores 0. Rows are processed independently, so duplicates get equal scores
        and empty input gives empty output. Other columns, including nulls, pass through; existing ``score`` and
        ``kept`` columns are overwritten.
        """
        scored = expand_struct(
            docs, map_texts(F.col("text"), self._quality_scores, "score double")
        )
        return scored.withColumn("kept", F.col("score") >= threshold)

    def _quality_scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        text_indices, feature_indices, values = hashed_features(
            texts, len(self.weights)
        )
        margins = self.intercept + np.bincount(
            text_indices, self.weights[feature_indices] * values, len(texts)
        )
        return {
            "score": np.where(
                np.bincount(text_indices, minlength=len(texts)) > 0,
                _sigmoid(margins),
                0.0,
            )
        }


def hashed_features(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as sorted COO arrays (text index, feature index, value), L2-normalised per text.

    Each word contributes two features: its lowercase form, and its shape combined with the previous word's shape and
    whether the two words are identical.
    """
    words = Tokens.split(texts)
    shapes = words.vocabulary
    text_indices = words.owners
    for pattern, symbol in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][words.ids]
    prev_hashes = np.zeros_like(shape_hashes)
    prev_hashes[1:] = (shape_hashes[:-1] + (words.ids[1:] == words.ids[:-1])) * (
        text_indices[1:] == text_indices[:-1]
    )
    hashes = np.concatenate(
        [
            hash_strings(pc.utf8_lower(words.vocabulary))[words.ids],
            splitmix64(shape_hashes + splitmix64(prev_hashes)),
        ]
    )
    feature_indices = (hashes % np.uint64(size)).astype(np.int64)
    flat_indices, counts = np.unique(
        np.tile(text_indices, 2) * size + feature_indices, return_counts=True
    )
    text_indices, feature_indices = np.divmod(flat_indices, size)
    return (
        text_indices,
        feature_indices,
        np.sqrt(counts / (2 * words.counts[text_indices])),
    )


def _fit_scorer(examples: DataFrame, num_features: int) -> LogisticRegressionModel:
    """Fit logistic regression on soft labels, with L1 regularisation to drop rare words.

    Each text is a positive example with weight ``good`` and a negative example with weight ``1 - good``.
    """
    vectors = map_texts(
        F.col("text"),
        partial(_feature_vectors, num_features),
        StructType().add("features", VectorUDT()),
    )
    estimator = LogisticRegression(
        weightCol="weight",
        family="binomial",
        regParam=1e-3,
        elasticNetParam=1,
        maxIter=30,
    )
    with releasing_scratch(examples.sparkSession):
        features_df = staged(
            expand_struct(examples, vectors).select("features", "good")
        )
        weighted_df = features_df.select(
            "features",
            F.posexplode(F.array(1 - F.col("good"), "good")).alias("label", "weight"),
        )
        return estimator.fit(weighted_df.where("weight > 1e-4"))


def _feature_vectors(size: int, texts: pa.Array) -> dict[str, pa.Array]:
    """Return the hashed features as sparse ``pyspark.ml`` vectors."""
    text_indices, feature_indices, values = hashed_features(texts, size)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32)
    type_and_size = [np.zeros(len(texts), np.int8), np.full(len(texts), size, np.int32)]
    list_arrays = [
        pa.ListArray.from_arrays(offsets, array)
        for array in (feature_indices.astype(np.int32), values)
    ]
    fields = list(to_arrow_type(VectorUDT()))
    field_arrays = [
        pa.array(array).cast(field.type)
        for array, field in zip(type_and_size + list_arrays, fields)
    ]
    return {"features": pa.StructArray.from_arrays(field_arrays, fields=fields)}


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
