"""Quality filtering with two fixed rules and an isolation forest whose threshold is calibrated on labelled rows.

Fitting uses only the text statistics and scoring is a narrow transformation, so texts are never shuffled.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.llm.batches import map_texts
from homeband.llm.frames import get_valid_labels
from homeband.llm.isolation_forest import IsolationForest
from homeband.llm.text_statistics import SMOOTHING_WORDS, measure_texts
from homeband.session import releasing_scratch, staged

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
UNCALIBRATED_THRESHOLD = 0.62

_SCORE_STEPS = 1000
_FOREST_STATISTICS = (
    "n_symbols",
    "n_dup_lines",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
    "n_cluttered_words",
    "n_echoes",
)


@dataclass(frozen=True)
class QualityRules:
    """A fitted ``forest`` and the anomaly score ``threshold`` at or above which a document is rejected.

    ``fit`` and ``judge`` expect the columns that ``text_statistics`` computes over the full, untruncated text.
    """

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame | None = None,
        num_trees: int = 100,
        seed: int = 42,
    ) -> "QualityRules":
        """Fit on the rows that pass the fixed rules, and calibrate on all those with a ``quality`` in ``labels``.

        ``stats_df`` is scanned several times. Texts are deduplicated for the forest, so frequently duplicated junk does
        not become an inlier. Calibration ignores null ids and null or conflicting labels. If either class is missing,
        as with an empty table, the threshold is ``UNCALIBRATED_THRESHOLD``, raised if needed to avoid rejecting a
        document labelled good.
        """
        features = F.array(*_per_word_ratios(stats_df, F.least)).alias("point")
        features_df = stats_df.filter(~_fails_fixed_rules(stats_df)).select(
            "doc_id", "text_hash", features
        )
        forest = IsolationForest.fit(features_df, ["text_hash"], num_trees, seed=seed)
        histograms = np.zeros((2, _SCORE_STEPS + 1), np.int64)
        if labels is not None:
            with releasing_scratch(stats_df.sparkSession):
                labelled = features_df.join(
                    staged(get_valid_labels(labels, "quality")), "doc_id"
                )
                binned = labelled.select(
                    "label",
                    F.floor(forest.score(F.col("point")) * _SCORE_STEPS).alias("step"),
                )
                for label, score_bin, count in (
                    binned.groupBy("label", "step").count().collect()
                ):
                    histograms[label, score_bin] = count
        return cls(forest, calibrate_threshold(bad=histograms[0], good=histograms[1]))

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly`` and ``kept`` columns, overwriting any with the same names.

        Null, empty and short texts fail the fixed rules. A score equal to the threshold is rejected. Rows are processed
        independently, so duplicates get equal results. Other columns, including nulls, pass through.
        """
        anomaly_score = self.forest.score(F.array(*_per_word_ratios(stats_df, F.least)))
        scored = stats_df.withColumns(
            {"base_failed": _fails_fixed_rules(stats_df), "anomaly": anomaly_score}
        )
        return scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly") < self.threshold)
        )

    def survivors(self, docs: DataFrame) -> DataFrame:
        """Return the documents ``judge`` would keep, unchanged, computing statistics and scores in a single step."""
        return docs.filter(
            map_texts(F.col("text"), self._judge_texts, "kept boolean").kept
        )

    def _judge_texts(self, texts: pa.Array) -> dict[str, np.ndarray]:
        stats = measure_texts(texts)
        anomaly_scores = self.forest.anomaly(
            np.column_stack(_per_word_ratios(stats, np.minimum))
        )
        return {"kept": ~_fails_fixed_rules(stats) & (anomaly_scores < self.threshold)}


def calibrate_threshold(bad: np.ndarray, good: np.ndarray) -> float:
    """Return the threshold with the fewest misclassifications, taking the middle one on ties.

    ``bad`` and ``good`` are histograms of anomaly scores, with equal-width bins from 0 to 1.
    """
    num_steps = len(good) - 1
    if not (bad.any() and good.any()):
        return max(
            UNCALIBRATED_THRESHOLD,
            (int(np.flatnonzero(good).max(initial=0)) + 1) / num_steps,
        )
    errors = good.sum() + np.cumsum(bad - good)
    best_bins = np.flatnonzero(errors == errors.min())
    return (int(best_bins[len(best_bins) // 2]) + 1) / num_steps


def _fails_fixed_rules(
    stats: DataFrame | Mapping[str, np.ndarray],
) -> Column | np.ndarray:
    n_words = stats["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _per_word_ratios(
    stats: DataFrame | Mapping[str, np.ndarray], min_fn: Callable
) -> list:
    """Return the noise statistics as per-word ratios, capped at 1.

    Length is excluded because long texts are rare but not lower quality.
    """
    smoothed_word_count = stats["n_words"] + SMOOTHING_WORDS
    return [
        min_fn(stats[name], smoothed_word_count) / smoothed_word_count
        for name in _FOREST_STATISTICS
    ]
