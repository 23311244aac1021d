"""Evaluate logged predictions against the listings' actual bands.

An entry is *successful* if it has no error and predicts a valid band, and *labelled* if its listing also has
one. Rows with the same ``log_id`` are redelivered duplicates; each task deduplicates locally before any shuffle.
The log may be heavily skewed towards one listing, so joins are either pre-aggregated per listing or salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeband.functions.bands import confidence, is_valid_band
from homeband.operators import metrics
from homeband.operators.joins import salted_join
from homeband.operators.revisions import deduplicate_by_id, latest
from homeband.operators.sampling import draw
from homeband.schema import SEED
from homeband.session import staged

LOG_ORDER = ("scored_at", "log_id")
BY_VERSION = ("model_version",)


def is_successful() -> Column:
    """Return whether an entry has no error and predicts a valid band."""
    return F.isnull("error_message") & is_valid_band("predicted")


def get_successful_entries(log: DataFrame) -> DataFrame:
    """Return the successful entries, including duplicates, with their ``confidence``."""
    return log.filter(is_successful()).withColumn(
        "confidence", confidence("probabilities")
    )


def deduplicate_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate entries, keeping ``log_id``, ``model_version`` and ``columns``."""
    return deduplicate_by_id(
        entries.select("log_id", "model_version", *columns), "log_id"
    )


def get_actual_bands(listings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ``actual`` band of each listing that has a valid one."""
    return listings.filter(is_valid_band("price_range")).selectExpr(
        "uid", "price_range AS actual", *extra_columns
    )


def get_labelled_entries(
    log: DataFrame,
    listings: DataFrame,
    from_log: Sequence[str] = (),
    from_listings: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated labelled entries with their ``predicted`` and ``actual`` bands and any extra columns."""
    entries = deduplicate_entries(
        get_successful_entries(log), "uid", "predicted", *from_log
    )
    return salted_join(
        entries, get_actual_bands(listings, *from_listings), "uid", "log_id", probe=log
    )


def count_labelled_entries(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Count labelled ``entries`` per version, actual band and predicted band."""
    grouped = get_labelled_entries(log, listings).groupBy(
        "model_version", "actual", "predicted"
    )
    return grouped.agg(F.expr("count(*) AS entries"))


def prediction_details(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each labelled entry's logged prediction with its actual band."""
    return (
        get_labelled_entries(log, listings, ["probabilities"])
        .withColumns(
            {"correct": metrics.is_correct(), "confidence": confidence("probabilities")}
        )
        .select(
            "log_id",
            "model_version",
            "uid",
            "actual",
            "predicted",
            "correct",
            "confidence",
            "probabilities",
        )
    )


def version_summary(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Summarize each version: entry and failure counts, plus accuracy and confidence over labelled entries."""
    outcomes = log.withColumns(
        {
            "failed": F.isnotnull("error_message"),
            "predicted": F.when(is_successful(), F.col("predicted")),
            "confidence": confidence("probabilities"),
        }
    )
    entries = deduplicate_entries(outcomes, "uid", "failed", "predicted", "confidence")
    return (
        salted_join(
            entries, get_actual_bands(listings), "uid", "log_id", "left", probe=log
        )
        .withColumn("hit", metrics.is_correct())
        .groupBy("model_version")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("count_if(failed) AS failed"),
            F.expr("count(hit) AS judged"),
            F.expr("count_if(hit) AS correct"),
            F.expr("avg(int(hit)) AS accuracy"),
            F.expr("avg(confidence) FILTER (WHERE hit IS NOT NULL) AS mean_confidence"),
        )
    )


def confidence_by_band(log: DataFrame) -> DataFrame:
    """Compute the mean confidence per version and predicted band."""
    entries = deduplicate_entries(
        get_successful_entries(log), "predicted", "confidence"
    )
    return metrics.confidence_by_band(
        metrics.count_predictions(entries, [*BY_VERSION, "predicted"]), BY_VERSION
    )


def error_counts(log: DataFrame) -> DataFrame:
    """Count failures by version and error message, with their share of the version's entries."""
    totals = (
        deduplicate_entries(log)
        .groupBy("model_version")
        .agg(F.expr("count(*) AS entries"))
    )
    failures = (
        deduplicate_entries(
            log.filter("error_message IS NOT NULL"), "error_message", "uid", "scored_at"
        )
        .groupBy("model_version", "error_message")
        .agg(
            F.expr("count(*) AS failures"),
            F.expr("count(DISTINCT uid) AS listing_count"),
            F.expr("min(scored_at) AS first_scored_at"),
            F.expr("max(scored_at) AS last_scored_at"),
        )
    )
    return failures.join(totals, "model_version").selectExpr(
        "model_version",
        "error_message",
        "failures",
        "listing_count",
        "failures / entries AS share",
        "first_scored_at",
        "last_scored_at",
    )


def calibration(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute calibration (accuracy by confidence level) per version."""
    return metrics.calibration(
        get_labelled_entries(log, listings, ["confidence"]), BY_VERSION
    )


def accuracy_by_city(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute accuracy, within-one-band accuracy and mean signed error per version and city."""
    return (
        get_labelled_entries(log, listings, from_listings=["city"])
        .withColumn("gap", metrics.signed_band_error())
        .groupBy("model_version", "city")
        .agg(
            F.expr("count(*) AS judged"),
            F.expr("count(DISTINCT uid) AS listing_count"),
            F.expr("avg(int(gap = 0)) AS accuracy"),
            F.expr("avg(int(abs(gap) <= 1)) AS within_one"),
            F.expr("avg(gap) AS mean_gap"),
        )
    )


def compare_versions(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare each pair of versions on the listings that both scored, using their latest predictions.

    Each listing is reduced to one prediction per version. Listings with the same band and predictions are
    then aggregated, so version pairs are generated once per such pattern rather than once per listing.
    """
    pattern_counts = (
        log.filter(is_successful())
        .groupBy("uid", "model_version")
        .agg(F.max_by("predicted", F.struct(*LOG_ORDER)).alias("predicted"))
        .groupBy("uid")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(model_version, predicted))) AS answers"
            )
        )
        .join(get_actual_bands(listings), "uid")
        .groupBy("actual", "answers")
        .agg(F.expr("count(*) AS listings"))
    )
    version_pairs = (
        pattern_counts.selectExpr("*", "posexplode(answers) AS (place, a)")
        .selectExpr("*", "explode(slice(answers, place + 2, size(answers))) AS b")
        .selectExpr(
            "*", "a.predicted = actual AS a_right", "b.predicted = actual AS b_right"
        )
    )
    conditions = {
        "shared": "true",
        "agree": "a.predicted = b.predicted",
        "both_right": "a_right AND b_right",
        "only_a_right": "a_right AND NOT b_right",
        "only_b_right": "b_right AND NOT a_right",
        "both_wrong": "NOT (a_right OR b_right)",
    }
    return (
        version_pairs.groupBy(
            F.expr("a.model_version AS version_a"),
            F.expr("b.model_version AS version_b"),
        )
        .agg(
            *(
                F.expr(f"sum(IF({condition}, listings, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .withColumn("accuracy_gain", F.expr("(only_b_right - only_a_right) / shared"))
    )


def confident_mistakes(
    log: DataFrame, listings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most confident misclassifications per version and actual band, at most one per listing."""
    misclassified = (
        get_successful_entries(log)
        .filter("confidence IS NOT NULL")
        .groupBy("uid", "model_version", "predicted")
        .agg(
            F.expr(
                "min(struct(-confidence AS doubt, log_id, predicted, confidence)) AS entry"
            )
        )
        .join(get_actual_bands(listings), "uid")
        .filter(~metrics.is_correct())
        .groupBy("uid", "model_version", "actual")
        .agg(F.expr("min(entry) AS entry"))
    )
    return _top_n_per_group(
        misclassified, ["model_version", "actual"], "entry", top_n
    ).select(
        "model_version",
        "actual",
        "place",
        "entry.log_id",
        "uid",
        "entry.predicted",
        "entry.confidence",
    )


def sampled_accuracy(
    log: DataFrame, listings: DataFrame, sample_size: int = 200, seed: int = SEED
) -> DataFrame:
    """Estimate accuracy and its standard error per version from ``sample_size`` random labelled entries."""
    entries = staged(get_labelled_entries(log, listings).drop("uid"))
    labelled = entries.withColumn("draw", F.expr(draw("log_id", seed, "log sample")))
    totals = labelled.groupBy("model_version").agg(F.expr("count(*) AS judged"))
    sample_counts = (
        _top_n_per_group(labelled, BY_VERSION, "draw", sample_size)
        .groupBy("model_version")
        .agg(
            F.expr("count(*) AS sampled"),
            F.count_if(metrics.is_correct()).alias("correct"),
        )
    )
    return (
        totals.join(sample_counts, "model_version")
        .withColumn("accuracy", F.expr("correct / sampled"))
        .withColumn(
            "standard_error", F.expr("sqrt(accuracy * (1 - accuracy) / sampled)")
        )
    )


def latest_predictions(log: DataFrame) -> DataFrame:
    """Return the latest successful prediction for each uid, across versions."""
    columns = ["uid", "log_id", "model_version", "scored_at", "predicted", "confidence"]
    return latest(
        get_successful_entries(log).filter("uid IS NOT NULL").select(columns),
        "uid",
        LOG_ORDER,
    )


def _top_n_per_group(
    df: DataFrame, group_columns: Sequence[str], order: str, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their row number in ``place``.

    Filtering on the row number lets each task apply the limit before the shuffle, so a huge group never
    lands in one task. Spark only applies this optimization up to a threshold; a larger ``top_n`` is rejected.
    """
    threshold_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if top_n > int(df.sparkSession.conf.get(threshold_key)):
        raise ValueError(f"Raise {threshold_key} to take {top_n} rows per group.")
    row_number = F.row_number().over(Window.partitionBy(*group_columns).orderBy(order))
    return df.withColumn("place", row_number).filter(F.col("place") <= top_n)
