"""Streaming jobs for the prediction log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from homeband.operators import metrics, prediction_log
from homeband.operators.joins import can_broadcast
from homeband.operators.revisions import latest
from homeband.session import bucketed, cached
from homeband.sources.keyed_table import KeyedTable, open_totals_table
from homeband.streaming.job import StreamJob


class AccuracyMonitor(StreamJob):
    """Tracks accuracy and confidence per model version over windows of ``window_days`` days that slide at midnight."""

    source = "prediction_log"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        listings: DataFrame,
        window_days: int = 7,
    ):
        super().__init__(spark, output)
        self._listings = listings
        self._days = window_days
        self._keys = ["model_version", "window_start"]
        schema = (
            "model_version string, window_start date, judged bigint, correct bigint, "
            "with_confidence bigint, confidence_sum double"
        )
        self._figures = open_totals_table(
            spark, f"{self.output}/accuracy_windows", schema, self._keys
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        successful_df = prediction_log.get_successful_entries(stream_df).withColumn(
            "day", F.to_date("scored_at")
        )
        deduplicated_df = prediction_log.deduplicate_entries(
            successful_df, "uid", "predicted", "confidence", "day"
        )
        actual_bands_df = bucketed(
            prediction_log.get_actual_bands(self._listings), "uid"
        )
        return deduplicated_df.writeStream.foreachBatch(
            partial(self._add, actual_bands_df)
        )

    def result(self) -> DataFrame:
        return self._figures.read().selectExpr(
            *self._keys,
            "judged",
            "correct",
            "correct / judged AS accuracy",
            "try_divide(confidence_sum, with_confidence) AS mean_confidence",
        )

    def _add(
        self, actual_bands_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Update window totals, joining per batch so entries can be pre-aggregated. The listings are not shuffled."""
        with cached(
            metrics.count_predictions(
                batch_df, ["uid", "model_version", "predicted", "day"]
            )
        ) as counts_df:
            labeled_df = (
                F.broadcast(counts_df) if can_broadcast(counts_df) else counts_df
            ).join(actual_bands_df, "uid")
            window_starts = F.sequence(F.date_sub("day", self._days - 1), "day")
            window_totals_df = (
                labeled_df.withColumn("window_start", F.explode(window_starts))
                .groupBy(self._keys)
                .agg(
                    F.sum("entries").alias("judged"),
                    metrics.count_correct_entries().alias("correct"),
                    F.sum("with_confidence").alias("with_confidence"),
                    F.sum("confidence_sum").alias("confidence_sum"),
                )
            )
            self._figures.upsert(window_totals_df, batch_id)


class LatestPredictions(StreamJob):
    """Maintains the latest successful prediction for each uid."""

    source = "prediction_log"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "uid bigint, log_id bigint, model_version string, scored_at timestamp_ntz, "
            "predicted string, confidence double"
        )
        keep_latest = partial(latest, key="uid", order=prediction_log.LOG_ORDER)
        self._current = KeyedTable(
            spark, f"{self.output}/latest_predictions", schema, ["uid"], keep_latest
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        return self._current.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._current.upsert(prediction_log.latest_predictions(batch_df), batch_id)
