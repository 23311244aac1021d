"""Streaming jobs for scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from homeband.models.price_model import PriceModel
from homeband.models.scoring import RESPONSE_SCHEMA, score_requests
from homeband.operators.requests import parse_and_validate_requests, outcome
from homeband.operators.revisions import deduplicate_by_id
from homeband.sources.keyed_table import open_totals_table
from homeband.streaming.job import StreamJob


class RequestScoring(StreamJob):
    """Appends exactly one response per request to ``answers``, using the saved model as of job startup."""

    source = "score_requests"

    def __init__(self, spark: SparkSession, output: str, model: PriceModel):
        super().__init__(spark, output)
        self._model = model
        self._answers = f"{self.output}/answers"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            score_requests(stream_df, self._model)
            .writeStream.format("parquet")
            .option("path", self._answers)
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(RESPONSE_SCHEMA).parquet(self._answers)


class ValidationCounts(StreamJob):
    """Counts distinct requests by hour sent and validation outcome."""

    source = "score_requests"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._keys = ["hour_start", "outcome"]
        schema = "hour_start timestamp_ntz, outcome string, requests bigint"
        self._counts = open_totals_table(
            spark, f"{self.output}/validation_counts", schema, self._keys
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Build from the date and hour, because date_trunc would convert wall-clock time via the session time zone.
        hour_start = F.to_date("sent_at").cast("timestamp_ntz") + F.make_dt_interval(
            hours=F.hour("sent_at")
        )
        outcomes_df = parse_and_validate_requests(stream_df).select(
            "request_id", hour_start.alias("hour_start"), outcome().alias("outcome")
        )
        return deduplicate_by_id(outcomes_df, "request_id").writeStream.foreachBatch(
            self._count
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(
            batch_df.groupBy(self._keys).agg(F.expr("count(*) AS requests")), batch_id
        )
