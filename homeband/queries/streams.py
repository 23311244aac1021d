"""Queries that run each streaming job over a full input table and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from homeband.models.price_model import PriceModel
from homeband.queries.evaluation import JUDGED_CTE, LOG_ENTRIES_CTE
from homeband.queries.loading import CSV_RECORDS_CTE, LATEST_REVISIONS_CTE
from homeband.queries.scoring import saved_model
from homeband.queries.text import TEXT_FEATURES_CTE
from homeband.queries.validation import CHECKED_REQUESTS_CTE
from homeband.schema import TEXT_FEATURES
from homeband.session import new_scratch_path
from homeband.sources.tables import (
    load,
    load_lexicon,
    read_stream,
    repartition_if_small,
    table_path,
)
from homeband.streaming.listings import CsvIngest, TextFeatureUpdates
from homeband.streaming.predictions import AccuracyMonitor, LatestPredictions
from homeband.streaming.requests import RequestScoring, ValidationCounts


def _load_stream(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return repartition_if_small(
        read_stream(spark, table_path(sf_dir, name), name),
        like=load(spark, sf_dir, name),
    )


def stream_ingest_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records the stream skipped, loaded and quarantined for each export file."""
    return CsvIngest(spark, new_scratch_path(spark, "stream")).catch_up(
        _load_stream(spark, sf_dir, "listing_csv")
    )


STREAM_INGEST_CSV_SQL = f"""
WITH {CSV_RECORDS_CTE}
SELECT l.file_name, count(*) AS records, count(*) - count(r.record_id) AS skipped,
       count(r.record_id) - count(problem) AS loaded, count(*) FILTER (problem = 'malformed') AS malformed,
       count(*) FILTER (problem = 'bad_uid') AS bad_uid, count(*) FILTER (problem = 'bad_value') AS bad_value
FROM listing_csv l LEFT JOIN records r ON l.record_id = r.record_id GROUP BY 1"""


def stream_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one response per request, using a model fitted and saved before the stream started."""
    job = RequestScoring(
        spark,
        new_scratch_path(spark, "stream"),
        PriceModel.load(spark, saved_model(spark, sf_dir)),
    )
    return job.catch_up(_load_stream(spark, sf_dir, "score_requests")).drop(
        "probabilities", "scored_at"
    )


def stream_validation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests by hour and validation outcome (valid, or the rejection reason)."""
    job = ValidationCounts(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(_load_stream(spark, sf_dir, "score_requests"))


STREAM_VALIDATION_COUNTS_SQL = f"""
WITH {CHECKED_REQUESTS_CTE}
SELECT date_trunc('hour', sent_at) AS hour_start,
       CASE WHEN error IS NULL THEN 'valid' WHEN error LIKE 'Missing%' THEN 'missing_features'
            ELSE regexp_extract(error, 'Invalid (.*):', 1) END AS outcome,
       count(*) AS requests
FROM checked GROUP BY ALL"""


def stream_accuracy_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and mean confidence per model version over a seven-day sliding window."""
    job = AccuracyMonitor(
        spark, new_scratch_path(spark, "stream"), load(spark, sf_dir, "listings")
    )
    return job.catch_up(_load_stream(spark, sf_dir, "prediction_log"))


STREAM_ACCURACY_MONITOR_SQL = f"""
WITH {JUDGED_CTE}
SELECT model_version, scored_at::DATE - days_back::INT AS window_start, count(*) AS judged,
       count(*) FILTER (is_right) AS correct, avg(is_right::INT) AS accuracy, avg(confidence) AS mean_confidence
FROM (SELECT *, correct AS is_right, unnest(range(7)) AS days_back FROM judged) GROUP BY 1, 2"""


def stream_text_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute text features for the latest revision of each incoming listing."""
    job = TextFeatureUpdates(
        spark, new_scratch_path(spark, "stream"), load_lexicon(spark, sf_dir)
    )
    return job.catch_up(_load_stream(spark, sf_dir, "listing_feed"))


STREAM_TEXT_FEATURES_SQL = f"""
WITH {LATEST_REVISIONS_CTE}, texts AS (SELECT * FROM revisions), {TEXT_FEATURES_CTE}
SELECT uid, feed_id, sent_at, {", ".join(TEXT_FEATURES)} FROM features"""


def stream_latest_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest predicted band for each scored listing."""
    job = LatestPredictions(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(_load_stream(spark, sf_dir, "prediction_log"))


STREAM_LATEST_PREDICTIONS_SQL = f"""
WITH {LOG_ENTRIES_CTE}
SELECT uid, log_id, model_version, scored_at, predicted, confidence FROM answered WHERE uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY scored_at DESC, log_id DESC) = 1"""
