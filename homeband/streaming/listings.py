"""Streaming jobs for CSV exports and listing revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from homeband.operators import csv_records
from homeband.operators.lexicon import Lexicon
from homeband.operators.revisions import latest_revisions
from homeband.operators.text import with_text_features
from homeband.schema import LISTING_SCHEMA, TEXT_FEATURES
from homeband.sources.keyed_table import KeyedTable
from homeband.streaming.job import StreamJob

_RECORD_SCHEMA = f"record_id bigint, file_name string, problem string, csv_text string, {LISTING_SCHEMA}, part string"


class CsvIngest(StreamJob):
    """Appends raw CSV records to the typed listings or the quarantine, and reports record counts per file.

    Both are partitions of a single ``records`` sink, so each batch is parsed once and committed to both atomically.
    Jobs that read listings accept that directory as an input location.
    """

    source = "listing_csv"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_header = (
            F.col("record_id") == 0 if "header" in stream_df.columns else F.lit(False)
        )
        fields_df = csv_records.split_records(
            stream_df.withColumn(
                "skipped", is_header | csv_records.is_empty_or_header()
            )
        )
        partition_col = F.when(F.col("skipped"), "skipped").otherwise(
            csv_records.destination()
        )
        records_df = (
            csv_records.cast_records(fields_df)
            .withColumn("part", partition_col)
            .drop("skipped")
        )
        return (
            records_df.writeStream.format("parquet")
            .partitionBy("part")
            .option("path", f"{self.output}/records")
        )

    def listings(self) -> DataFrame:
        """Return the listings loaded so far, with their source file and record ID."""
        return (
            self._records()
            .filter("part = 'listings'")
            .select(*csv_records.LOADED_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the records quarantined so far, with their raw text and rejection reason."""
        return (
            self._records()
            .filter("part = 'quarantine'")
            .select(*csv_records.QUARANTINE_COLUMNS)
        )

    def result(self) -> DataFrame:
        conditions = {
            "records": "true",
            "skipped": "part = 'skipped'",
            "loaded": "part = 'listings'",
        }
        conditions |= {
            problem: f"part = 'quarantine' AND problem = '{problem}'"
            for problem in csv_records.PROBLEMS
        }
        count_exprs = (
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
        return self._records().groupBy("file_name").agg(*count_exprs)

    def _records(self) -> DataFrame:
        return self.spark.read.schema(_RECORD_SCHEMA).parquet(f"{self.output}/records")


class TextFeatureUpdates(StreamJob):
    """Maintains text features for each listing's latest revision, processing only incoming descriptions."""

    source = "listing_feed"

    def __init__(self, spark: SparkSession, output: str, lexicon: Lexicon):
        super().__init__(spark, output)
        self._lexicon = lexicon
        feature_fields = [
            f"{name} {'double' if name == 'sentiment' else 'int'}"
            for name in TEXT_FEATURES
        ]
        schema = ", ".join(
            ["uid bigint, feed_id bigint, sent_at timestamp_ntz", *feature_fields]
        )
        self._features = KeyedTable(
            spark, f"{self.output}/text_features", schema, ["uid"], latest_revisions
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select(
            "uid", "feed_id", "sent_at", "description"
        ).writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        return self._features.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        features_df = with_text_features(latest_revisions(batch_df), self._lexicon)
        self._features.upsert(features_df.drop("description"), batch_id)
