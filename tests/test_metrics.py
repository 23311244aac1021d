import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from homeband.functions.bands import band_index, confidence, argmax_band
from homeband.functions.numbers import rounded_ratio
from homeband.operators import metrics
from homeband.queries.evaluation import (
    accuracy_summary,
    prediction_detail,
    sampled_accuracy_estimate,
)
from homeband.session import create_local_dataframe
from tests.comparing import assert_same_rows, collect_by_key
from tests.samples import LOW, MIDDLE, SECOND, TOP


def make_prediction_counts(spark, rows):
    return metrics.count_predictions(
        create_local_dataframe(
            spark, rows, "actual string, predicted string, confidence double"
        )
    )


def test_band_with_no_predictions_or_no_support_scores_zero(spark):
    counts_df = make_prediction_counts(
        spark, [(LOW, LOW, 0.9), (LOW, MIDDLE, 0.4), (TOP, LOW, 0.5), (LOW, LOW, None)]
    )

    assert_same_rows(
        metrics.classification_report_by_band(counts_df)
        .select("band", "support", *metrics.METRIC_NAMES, "mean_confidence")
        .collect(),
        [
            (LOW, 3, 2 / 3, 2 / 3, 2 / 3, 0.7),
            (MIDDLE, 0, 0.0, 0.0, 0.0, 0.4),
            (TOP, 1, 0.0, 0.0, 0.0, None),
        ],
    )
    assert_same_rows(
        metrics.average_metrics(
            metrics.classification_report_by_band(counts_df)
        ).collect(),
        [("macro", 2 / 9, 2 / 9, 2 / 9, 4), ("weighted", 0.5, 0.5, 0.5, 4)],
    )


def test_weighted_metrics_match_spark_evaluator(spark, tables):
    details_df = prediction_detail(spark, tables)
    indexed_df = details_df.select(
        *(
            band_index(column).cast("double").alias(column)
            for column in ("actual", "predicted")
        )
    )
    evaluator = MulticlassClassificationEvaluator(
        labelCol="actual", predictionCol="predicted"
    )

    scores = collect_by_key(
        metrics.average_metrics(
            metrics.classification_report_by_band(metrics.count_predictions(details_df))
        ),
        "average",
    )["weighted"]

    for metric, spark_metric in zip(
        metrics.METRIC_NAMES, ("weightedPrecision", "weightedRecall", "f1")
    ):
        assert scores[metric] == pytest.approx(
            evaluator.setMetricName(spark_metric).evaluate(indexed_df)
        )


def test_failures_are_counted_separately_from_predictions(spark):
    counts_df = make_prediction_counts(
        spark,
        [
            (LOW, LOW, 0.9),
            (LOW, TOP, 0.3),
            (LOW, TOP, 0.3),
            (LOW, None, None),
            (TOP, None, None),
        ],
    )

    assert_same_rows(
        metrics.accuracy_with_failures(counts_df).collect(),
        [
            (LOW, 1, 3, 1, 0.3333, 0.5),
            (TOP, 1, 0, 0, None, None),
            ("all", 2, 3, 1, 0.3333, 0.5),
        ],
    )


def test_rounded_ratio_rounds_half_to_even(spark):
    counts = [(1, 32), (3, 32), (2469, 20_000), (2469 * 10**8 + 1, 2 * 10**12), (1, 0)]
    ratios_df = create_local_dataframe(spark, counts, "a bigint, b bigint").select(
        rounded_ratio(F.col("a"), F.col("b"), 4)
    )

    assert [ratio for (ratio,) in ratios_df.collect()] == [
        0.0312,
        0.0938,
        0.1234,
        0.1235,
        None,
    ]


def test_confidence_ignores_non_finite_values_and_argmax_breaks_ties_by_lower_band(
    spark,
):
    probability_arrays = [
        [0.1, 0.4, 0.1, 0.4, 0.0],
        [math.nan, math.inf, None, 0.3],
        [-math.inf],
        [],
        None,
    ]
    df = create_local_dataframe(
        spark,
        [(probabilities,) for probabilities in probability_arrays],
        "p array<double>",
    )

    assert [value for (value,) in df.select(confidence("p")).collect()] == [
        0.4,
        0.3,
        None,
        None,
        None,
    ]
    assert df.select(argmax_band("p")).first() == (SECOND,)


def test_sampled_accuracy_is_deterministic_and_close_to_exact_accuracy(spark, tables):
    exact = collect_by_key(accuracy_summary(spark, tables), "model_version")

    estimates = collect_by_key(
        sampled_accuracy_estimate(spark, tables), "model_version"
    )

    assert estimates == collect_by_key(
        sampled_accuracy_estimate(spark, tables), "model_version"
    )
    assert estimates.keys() == exact.keys()
    for version, estimate in estimates.items():
        assert (estimate.judged, estimate.sampled) == (
            exact[version].judged,
            min(200, estimate.judged),
        )
        assert estimate.accuracy == pytest.approx(
            exact[version].accuracy, abs=0.12 if estimate.judged > 200 else 1e-12
        )
        assert estimate.standard_error == pytest.approx(
            math.sqrt(estimate.accuracy * (1 - estimate.accuracy) / estimate.sampled)
        )
