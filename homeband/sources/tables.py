"""Batch and streaming readers that apply the declared schemas to Parquet tables."""

import math
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from homeband.operators.lexicon import Lexicon
from homeband.schema import TABLE_SCHEMAS, MissingColumnsError
from homeband.sources.outputs import resolve_location

_FILES_PER_CORE = 4
_PARQUET_BYTES_PER_CORE = 128 << 20
_SMALL_INPUT_BYTES = 32 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def table_path(folder: str, name: str) -> str:
    """Return the path to table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the Parquet data at ``location`` using the declared schema of table ``name``.

    Spark would read missing columns as nulls, so data with missing columns is rejected: it is likely the wrong table.
    """
    path = resolve_location(spark, location)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    try:
        stored_columns = spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return df
    if missing_columns := [
        column for column in df.columns if column not in stored_columns
    ]:
        raise MissingColumnsError(
            f"{location} is no {name} table: it lacks {missing_columns}"
        )
    return df


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name`` from ``folder``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        resolve_location(spark, table_path(folder, name))
    )


def load_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Load the stop words, lemma forms and polarity words from the tables in ``folder``."""
    return Lexicon(partial(load, spark, folder))


def build_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that limits each micro-batch to a few files per core."""
    return spark.readStream.option(
        "maxFilesPerTrigger", _FILES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def read_stream(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Stream existing and new Parquet files at ``location`` using the schema of table ``name``.

    Every micro-batch commits all state store partitions, so batches are limited by bytes rather than file count.
    """
    parent, separator, basename = (
        resolve_location(spark, location).rstrip("/").rpartition("/")
    )
    max_bytes = _PARQUET_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes).schema(
        read_table(spark, location, name).schema
    )
    # A file stream requires a directory or a glob; using a glob also supports a single file.
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def repartition_if_small(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition input that is too small for Spark to split, so expensive per-row work can use all cores.

    Rows are hash-partitioned by the first column, their ID. Large inputs are returned unchanged.
    Streams have no size estimate, so pass a comparable batch DataFrame as ``like``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        (df if like is None else like)
        ._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
    )
    partitions = min(cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK))
    return (
        df.repartition(partitions, df.columns[0])
        if partitions > 1 and size_bytes < _SMALL_INPUT_BYTES
        else df
    )
