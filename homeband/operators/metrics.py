"""Classification metrics.

Most are computed from pre-aggregated prediction counts: each row represents ``entries`` predictions with the same
``actual`` and ``predicted`` band, of which ``with_confidence`` have confidences that sum to ``confidence_sum``.
The counts are additive and take a few dozen rows per model regardless of the number of predictions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeband.functions.bands import band_from_index, band_code, band_index
from homeband.functions.numbers import ratio_or_zero, rounded_ratio
from homeband.schema import BANDS

CONFIDENCE_BINS = 10
METRIC_NAMES = ("precision", "recall", "f1")

_CORRECT_CONDITION = "predicted = actual"


def count_predictions(
    predictions_df: DataFrame, group_cols: Sequence[str] = ("actual", "predicted")
) -> DataFrame:
    """Aggregate row-level predictions into counts and ``confidence`` sums by ``group_cols``."""
    return predictions_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS entries"),
        F.expr("count(confidence) AS with_confidence"),
        F.expr("sum(confidence) AS confidence_sum"),
    )


def is_correct() -> Column:
    """Check whether the predicted band equals the actual band; null if either is null."""
    return F.expr(_CORRECT_CONDITION)


def signed_band_error() -> Column:
    """Return the prediction error in bands, positive for an overestimate."""
    return band_code("predicted") - band_code("actual")


def count_entries_where(condition: str) -> Column:
    """Return an aggregate that sums the prediction counts matching a SQL ``condition``."""
    return F.expr(f"coalesce(sum(entries) FILTER (WHERE {condition}), 0)")


def count_correct_entries() -> Column:
    """Return an aggregate that sums the counts of correct predictions."""
    return count_entries_where(_CORRECT_CONDITION)


def mean_confidence(condition: str = "true") -> Column:
    """Return an aggregate for mean confidence over the prediction counts matching ``condition``; null if none."""
    total, count = (
        f"sum({name}) FILTER (WHERE {condition})"
        for name in ("confidence_sum", "with_confidence")
    )
    return F.expr(f"try_divide({total}, {count})")


def confusion_counts(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each group's flattened ``confusion`` matrix: 25 counts ordered by actual band, then predicted band."""
    cells_df = counts_df.withColumn(
        "cell", band_index("actual") * len(BANDS) + band_index("predicted")
    )
    cell_counts = [
        count_entries_where(f"cell = {cell}") for cell in range(len(BANDS) ** 2)
    ]
    return cells_df.groupBy(*group_cols).agg(F.array(cell_counts).alias("confusion"))


def confusion_matrix(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and (actual, predicted) band pair, including pairs with a zero count."""
    return (
        confusion_counts(counts_df, group_cols)
        .selectExpr(*group_cols, "posexplode(confusion) AS (cell, entries)")
        .selectExpr(
            "*",
            f"int(cell DIV {len(BANDS)}) AS actual_index",
            f"cell % {len(BANDS)} AS predicted_index",
        )
        .withColumns(
            {axis: band_from_index(f"{axis}_index") for axis in ("actual", "predicted")}
        )
        .select(
            *group_cols,
            "actual",
            "predicted",
            "actual_index",
            "predicted_index",
            "entries",
        )
    )


def classification_report_by_band(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F1 for each band that occurs as actual or predicted, treating 0/0 as 0.

    If the input has ``confidence_sum``, also add the ``mean_confidence`` of each band's predictions.
    """
    aggregates = [
        count_entries_where("actual = band").alias("support"),
        count_entries_where("predicted = band").alias("predicted_count"),
        count_correct_entries().alias("hits"),
    ]
    if "confidence_sum" in counts_df.columns:
        aggregates.append(mean_confidence("predicted = band").alias("mean_confidence"))
    exploded_df = counts_df.withColumn(
        "band", F.explode(F.array_distinct(F.array("actual", "predicted")))
    )
    band_counts_df = exploded_df.groupBy(*group_cols, "band").agg(*aggregates)
    true_positives = F.col("hits")
    support = F.col("support")
    predicted_count = F.col("predicted_count")
    return band_counts_df.withColumns(
        {
            "precision": ratio_or_zero(true_positives, predicted_count),
            "recall": ratio_or_zero(true_positives, support),
            "f1": ratio_or_zero(2 * true_positives, predicted_count + support),
        }
    )


def average_metrics(report_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the macro and support-weighted averages of a ``classification_report_by_band`` result."""
    means = [
        F.expr(f"sum(weight * {name}) / sum(weight) AS {name}") for name in METRIC_NAMES
    ]
    return (
        report_df.selectExpr(
            "*", "stack(2, 'macro', 1L, 'weighted', support) AS (average, weight)"
        )
        .groupBy(*group_cols, "average")
        .agg(*means, F.expr("sum(support) AS support"))
    )


def accuracy_by_band(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy per actual band, rounded to four decimal places."""
    return (
        counts_df.groupBy(*group_cols, "actual")
        .agg(
            F.expr("sum(entries) AS predictions"),
            count_correct_entries().alias("correct"),
        )
        .withColumn(
            "accuracy", rounded_ratio(F.col("correct"), F.col("predictions"), 4)
        )
    )


def accuracy_with_failures(counts_df: DataFrame) -> DataFrame:
    """Report failures (null ``predicted``), accuracy and mean confidence per actual band, plus an 'all' row."""
    prediction_count = count_entries_where("predicted IS NOT NULL")
    aggregates = [
        count_entries_where("predicted IS NULL").alias("failed"),
        prediction_count.alias("predictions"),
        count_correct_entries().alias("correct"),
        rounded_ratio(count_correct_entries(), prediction_count, 4).alias("accuracy"),
        mean_confidence().alias("mean_confidence"),
    ]
    overall_df = counts_df.agg(*aggregates).withColumn("actual", F.lit("all"))
    return counts_df.groupBy("actual").agg(*aggregates).unionByName(overall_df)


def confidence_by_band(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean confidence per predicted band."""
    return counts_df.groupBy(*group_cols, "predicted").agg(
        F.expr("sum(entries) AS entries"),
        F.expr("sum(with_confidence) AS with_confidence"),
        mean_confidence().alias("mean_confidence"),
    )


def calibration(predictions_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Bin row-level predictions by confidence and report each bin's accuracy, plus coverage and accuracy at or above it."""
    bin_sql = (
        f"int(least(floor(confidence * {CONFIDENCE_BINS}), {CONFIDENCE_BINS - 1}))"
    )
    bins_df = (
        predictions_df.filter("confidence >= 0 AND confidence <= 1")
        .groupBy(*group_cols, F.expr(f"{bin_sql} AS bin_no"))
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("avg(confidence) AS mean_confidence"),
            F.expr(f"count_if({_CORRECT_CONDITION}) AS correct"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(F.desc("bin_no"))
    total_count = F.sum("entries")
    correct_count = F.sum("correct")
    return bins_df.withColumns(
        {
            "accuracy": F.expr("correct / entries"),
            "coverage_above": total_count.over(cumulative_window)
            / total_count.over(group_window),
            "accuracy_above": correct_count.over(cumulative_window)
            / total_count.over(cumulative_window),
        }
    ).drop("correct")
