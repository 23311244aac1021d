"""Evaluation metrics for the model versions in the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from homeband.operators import metrics, prediction_log
from homeband.operators.prediction_log import BY_VERSION
from homeband.queries.sql_parts import BAND_LIST, round_half_even_sql
from homeband.sources.tables import load

LOG_ENTRIES_CTE = f"""
entries AS (
    SELECT DISTINCT ON (log_id) *, list_max(list_filter(probabilities, lambda p: isfinite(p))) AS confidence
    FROM prediction_log
), answered AS (SELECT * FROM entries WHERE error_message IS NULL AND predicted IN {BAND_LIST})"""

JUDGED_CTE = f"""{LOG_ENTRIES_CTE},
judged AS (
    SELECT answered.*, price_range AS actual, city, predicted = price_range AS correct
    FROM answered JOIN listings USING (uid) WHERE price_range IN {BAND_LIST}
)"""


def _load_log_and_listings(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, sf_dir, "prediction_log"), load(spark, sf_dir, "listings")


def _load_prediction_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prediction_log.count_labelled_entries(*_load_log_and_listings(spark, sf_dir))


def accuracy_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute prediction counts, accuracy and mean confidence per model version."""
    return prediction_log.version_summary(*_load_log_and_listings(spark, sf_dir))


ACCURACY_SUMMARY_SQL = f"""
WITH {JUDGED_CTE}
SELECT e.model_version, count(*) AS entries, count(e.error_message) AS failed, count(j.log_id) AS judged,
       count(*) FILTER (j.correct) AS correct, avg(j.correct::INT) AS accuracy,
       avg(j.confidence) AS mean_confidence
FROM entries e LEFT JOIN judged j ON e.log_id = j.log_id GROUP BY 1"""


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count predictions by actual and predicted band for each model version."""
    return metrics.confusion_matrix(_load_prediction_counts(spark, sf_dir), BY_VERSION)


CONFUSION_MATRIX_SQL = f"""
WITH {JUDGED_CTE}, cells AS (
    SELECT model_version, {BAND_LIST}[cell // 5 + 1] AS actual, {BAND_LIST}[cell % 5 + 1] AS predicted,
           (cell // 5)::INT AS actual_index, (cell % 5)::INT AS predicted_index
    FROM (SELECT model_version, unnest(range(25)) AS cell FROM (SELECT DISTINCT model_version FROM judged))
)
SELECT cells.*, count(log_id) AS entries
FROM cells LEFT JOIN judged USING (model_version, actual, predicted) GROUP BY ALL"""


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model version and band."""
    return metrics.classification_report_by_band(
        _load_prediction_counts(spark, sf_dir), BY_VERSION
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH {JUDGED_CTE},
bands AS (SELECT model_version, actual AS band FROM judged UNION SELECT model_version, predicted FROM judged)
SELECT model_version, band, count(*) FILTER (actual = band) AS support,
       count(*) FILTER (predicted = band) AS predicted_count, count(*) FILTER (actual = band AND correct) AS hits,
       if(hits = 0, 0, hits / predicted_count) AS "precision", if(hits = 0, 0, hits / support) AS recall,
       if(hits = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
FROM bands JOIN judged USING (model_version) GROUP BY 1, 2"""


def averaged_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute macro and support-weighted averages of precision, recall and F1 per model version."""
    return metrics.average_metrics(classification_report(spark, sf_dir), BY_VERSION)


AVERAGED_METRICS_SQL = f"""
WITH report AS ({CLASSIFICATION_REPORT_SQL})
SELECT model_version, 'macro' AS average, avg("precision") AS "precision", avg(recall) AS recall, avg(f1) AS f1,
       sum(support)::BIGINT AS support
FROM report GROUP BY 1
UNION ALL
SELECT model_version, 'weighted', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM report GROUP BY 1"""


def confidence_by_predicted_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean confidence per model version and predicted band. Labels are not required."""
    return prediction_log.confidence_by_band(load(spark, sf_dir, "prediction_log"))


CONFIDENCE_BY_PREDICTED_BAND_SQL = f"""
WITH {LOG_ENTRIES_CTE}
SELECT model_version, predicted, count(*) AS entries, count(confidence) AS with_confidence,
       avg(confidence) AS mean_confidence
FROM answered GROUP BY ALL"""


def accuracy_by_price_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy per model version and actual band."""
    return metrics.accuracy_by_band(_load_prediction_counts(spark, sf_dir), BY_VERSION)


ACCURACY_BY_PRICE_RANGE_SQL = f"""
WITH {JUDGED_CTE}
SELECT *, {round_half_even_sql("correct", "predictions", 4)} AS accuracy FROM (
    SELECT model_version, actual, count(*) AS predictions, count(*) FILTER (correct) AS correct
    FROM judged GROUP BY 1, 2
)"""


def prediction_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join logged predictions to their actual bands."""
    return prediction_log.prediction_details(*_load_log_and_listings(spark, sf_dir))


PREDICTION_DETAIL_SQL = f"""
WITH {JUDGED_CTE}
SELECT log_id, model_version, uid, actual, predicted, correct, confidence, probabilities FROM judged"""


def scoring_error_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count scoring failures, which the metrics exclude, by model version and error message."""
    return prediction_log.error_counts(load(spark, sf_dir, "prediction_log"))


SCORING_ERROR_COUNTS_SQL = f"""
WITH {LOG_ENTRIES_CTE}
SELECT model_version, error_message, count(*) AS failures, count(DISTINCT uid) AS listing_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share,
       min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at
FROM entries GROUP BY 1, 2 QUALIFY error_message IS NOT NULL"""


def confidence_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy per confidence bin, plus coverage and accuracy at each confidence threshold."""
    return prediction_log.calibration(*_load_log_and_listings(spark, sf_dir))


CONFIDENCE_CALIBRATION_SQL = f"""
WITH {JUDGED_CTE}, binned AS (
    SELECT *, least(floor(10 * confidence), 9)::INT AS bin_no FROM judged WHERE confidence BETWEEN 0 AND 1
)
SELECT model_version, bin_no, count(*) AS entries, avg(confidence) AS mean_confidence,
       avg(correct::INT) AS accuracy,
       sum(count(*)) OVER above / sum(count(*)) OVER (PARTITION BY model_version) AS coverage_above,
       sum(sum(correct::INT)) OVER above / sum(count(*)) OVER above AS accuracy_above
FROM binned GROUP BY 1, 2 WINDOW above AS (PARTITION BY model_version ORDER BY bin_no DESC)"""


def accuracy_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and bias (mean signed band error) per model version and city."""
    return prediction_log.accuracy_by_city(*_load_log_and_listings(spark, sf_dir))


ACCURACY_BY_CITY_SQL = f"""
WITH {JUDGED_CTE}
SELECT model_version, city, count(*) AS judged, count(DISTINCT uid) AS listing_count,
       avg(correct::INT) AS accuracy, avg((abs(gap) <= 1)::INT) AS within_one, avg(gap) AS mean_gap
FROM (SELECT *, list_position({BAND_LIST}, predicted) - list_position({BAND_LIST}, actual) AS gap FROM judged)
GROUP BY 1, 2"""


def compare_model_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare model versions pairwise on the listings both scored, to help decide which to promote."""
    return prediction_log.compare_versions(*_load_log_and_listings(spark, sf_dir))


COMPARE_MODEL_VERSIONS_SQL = f"""
WITH {JUDGED_CTE}, latest AS (
    SELECT * FROM judged
    QUALIFY row_number() OVER (PARTITION BY model_version, uid ORDER BY scored_at DESC, log_id DESC) = 1
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS shared,
       count(*) FILTER (a.predicted = b.predicted) AS agree,
       count(*) FILTER (a.correct AND b.correct) AS both_right,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
       count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong,
       (only_b_right - only_a_right) / shared AS accuracy_gain
FROM latest a JOIN latest b ON a.uid = b.uid AND a.model_version < b.model_version GROUP BY 1, 2"""


def confident_mistakes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most confident misclassifications per version and actual band, for label and model review."""
    return prediction_log.confident_mistakes(*_load_log_and_listings(spark, sf_dir))


CONFIDENT_MISTAKES_SQL = f"""
WITH {JUDGED_CTE}, mistakes AS (
    SELECT * FROM judged WHERE NOT correct AND confidence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_version, uid ORDER BY confidence DESC, log_id) = 1
)
SELECT model_version, actual,
       row_number() OVER (PARTITION BY model_version, actual ORDER BY confidence DESC, log_id)::INT AS place,
       log_id, uid, predicted, confidence
FROM mistakes QUALIFY place <= 10"""


def sampled_accuracy_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each model version's accuracy and its sampling error from 200 random predictions."""
    return prediction_log.sampled_accuracy(*_load_log_and_listings(spark, sf_dir))
