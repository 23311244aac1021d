"""Versioned output directories for job tables.

Each run writes to its own subdirectory, then commits by updating the ``_current.json`` manifest in a single rename.
A rerun therefore replaces all of a job's tables atomically, and a failed run leaves the previous tables intact.
"""

import posixpath
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from homeband.session import run_concurrently
from homeband.sources import files

# Use a header row and escape quotes by doubling them; backslashes are treated literally.
CSV_DIALECT = {"header": True, "escape": '"'}

_MANIFEST_FILE = "_current.json"


class JobRun:
    """Writes the tables of one job run. ``tables`` holds the Parquet tables written so far, read back from storage."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = output
        self._folder = f"run-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        self.paths: dict[str, str] = {}
        self.tables: dict[str, DataFrame] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        path = self._place(name, name)
        df.write.parquet(path)
        self.tables[name] = self._spark.read.schema(df.schema).parquet(path)
        return self.tables[name]

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self._spark, [partial(self.write, name, df) for name, df in tables.items()]
        )

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Write each report as a single file, preserving row order. Intended only for small tables."""
        self.write_all(
            {name: report_df.coalesce(1) for name, report_df in reports.items()}
        )

    def write_apart(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Route each row to its ``destination`` table in one pass; ``columns_by_table`` lists each table's columns."""
        folder = f"apart-{len(self.paths)}"
        writer = df.withColumn("table", destination).write.partitionBy("table")
        writer.parquet(posixpath.join(self._output, self._folder, folder))
        for name, columns in columns_by_table.items():
            path = self._place(name, f"{folder}/table={name}")
            empty_df = df.select(*columns).limit(0)
            if not files.exists(self._spark, path):
                empty_df.write.parquet(path)
            self.tables[name] = self._spark.read.schema(empty_df.schema).parquet(path)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as CSV files with a header, preserving quotes, line breaks and surrounding whitespace."""
        writer = df.write.options(**CSV_DIALECT)
        writer.csv(
            self._place(name, name),
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def _place(self, name: str, folder: str) -> str:
        self.paths[name] = f"{self._folder}/{folder}"
        return posixpath.join(self._output, self.paths[name])


@contextmanager
def replacing(spark: SparkSession, output: str) -> Iterator[JobRun]:
    """Yield a new run whose tables replace those with the same names in ``output`` if the block succeeds."""
    run = JobRun(spark, output)
    yield run
    files.publish_json(
        spark,
        posixpath.join(output, _MANIFEST_FILE),
        _read_manifest(spark, output) | run.paths,
    )


def get_current_table_paths(spark: SparkSession, output: str) -> dict[str, str]:
    """Return the path to the current version of each table in ``output``."""
    return {
        name: posixpath.join(output, path)
        for name, path in _read_manifest(spark, output).items()
    }


def list_superseded_runs(spark: SparkSession, output: str) -> list[str]:
    """List the runs in ``output`` with no current table. Jobs never delete data; cleanup is left to its owner."""
    active_runs = {
        path.split("/")[0] for path in _read_manifest(spark, output).values()
    }
    runs = files.names(spark, posixpath.join(output, "run-*"))
    return [posixpath.join(output, name) for name in runs if name not in active_runs]


def resolve_location(spark: SparkSession, location: str) -> str:
    """Return ``location`` if it exists; otherwise resolve ``OUTPUT/NAME`` to that table's current version."""
    if files.exists(spark, location):
        return location
    output, name = posixpath.split(location.rstrip("/"))
    if path := get_current_table_paths(spark, output).get(name):
        return path
    raise files.MissingInputError(f"Input not found: {location}")


def _read_manifest(spark: SparkSession, output: str) -> dict[str, str]:
    path = posixpath.join(output, _MANIFEST_FILE)
    return files.read_json(spark, path) if files.exists(spark, path) else {}
