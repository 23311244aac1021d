"""Base class and shared configuration for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Duplicates can arrive arbitrarily late, so deduplication state never expires and must be kept off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job over the ``source`` table that stores both its results and its checkpoint in ``output``.

    Restarting with the same output directory resumes the job with exactly-once semantics. Late rows
    are never dropped.
    """

    source: str

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output.rstrip("/")

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform ``stream_df`` and return a writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute'; if omitted, stop after all available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(stream_df)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.output}/_progress")
        )
        with _QUERY_START_LOCK, _apply_default_settings(
            self.spark, _ROCKSDB_STATE_SETTINGS
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, so a query inherits them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
