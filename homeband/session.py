"""Session setup, the shared scratch directory and helpers for running Spark jobs."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from homeband.sources import files

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Thread-local Spark property that holds the subdirectory for the current thread's scratch tables.
_SCRATCH_SCOPE = "homeband.scratch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any session the caller provides."""
    builder = SparkSession.builder.appName("homeband").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="homeband-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return _new_path(spark, spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE), prefix)


def _new_path(spark: SparkSession, scope: str | None, prefix: str) -> str:
    return posixpath.join(
        get_shared_folder(spark),
        "homeband",
        scope or "",
        f"{prefix}-{uuid.uuid4().hex}",
    )


@contextmanager
def releasing_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Write the scratch tables of a ``with`` block to a new directory and delete it on exit.

    Yields a function like ``staged`` for results that must outlive the block.
    """
    sc = spark.sparkContext
    scratch_dir = _new_path(spark, None, "block")
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE)
    sc.setLocalProperty(_SCRATCH_SCOPE, posixpath.basename(scratch_dir))
    try:
        yield lambda table: _write_and_reload(
            table, _new_path(spark, outer_scope, "staged")
        )
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE, outer_scope)
        files.remove(spark, scratch_dir)


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` to the shared directory so its rows and partitioning survive executor failures."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def staged(table: DataFrame) -> DataFrame:
    """Write ``table`` to the shared directory as Parquet and reload it, for repeated scans with column pruning."""
    return _write_and_reload(table, new_scratch_path(table.sparkSession, "staged"))


def _write_and_reload(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def bucketed(table: DataFrame, key: str) -> DataFrame:
    """Store ``table`` in the shared directory, bucketed and sorted so joins on ``key`` do not reshuffle it.

    Spark supports bucketing only for catalog tables. The catalog entry is dropped immediately; the files remain.
    """
    spark = table.sparkSession
    table_name = f"homeband_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        table.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark, "bucketed")
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` for the duration of a ``with`` block."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow makes it a local relation of known size."""
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
