"""A copy-on-write Parquet table that supports upserts and is read with a plain scan."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeband.session import new_scratch_path
from homeband.sources import files

BUCKET_BYTES = 64 << 20

_FIRST_BUCKETS = 8


class KeyedTable:
    """A table with one row per key, in hash buckets of bounded size. Upserts rewrite only the affected buckets.

    ``combine`` reduces rows to one per key and must be commutative and associative (e.g. latest record, sum).
    A bucket directory is committed once it is listed in the ``_parts.json`` manifest. The manifest is replaced
    with a single rename, so a failure at any point leaves either the old table or the new one. Concurrent writers
    are not supported. Unreferenced directories are kept for active readers; cleanup is left to the owner's
    retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._location = location.rstrip("/")
        self._index = f"{self._location}/_parts.json"
        self._schema = schema
        self._keys = list(keys)
        self._combine = combine

    def exists(self) -> bool:
        return files.exists(self._spark, self._index)

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``changes``, which should have at most a few rows per key, into the table.

        Streaming callers pass ``batch_id`` to make the upsert idempotent when a batch is replayed after a restart.
        """
        state = self._state()
        last_batch_id = state["last_batch"]
        if batch_id not in (None, last_batch_id, last_batch_id + 1):
            raise ValueError(
                f"{self._location} is out of step with the stream: batch {batch_id} follows {last_batch_id}."
            )
        if batch_id == last_batch_id:
            # Upstream stateful operators only commit their state if the batch is consumed.
            changes.write.format("noop").mode("append").save()
            return
        changes_path = new_scratch_path(self._spark, "changes")
        changes.write.parquet(changes_path)
        state |= self._merge(changes_path, state["buckets"], state["parts"])
        state["last_batch"] = last_batch_id if batch_id is None else batch_id
        files.publish_json(self._spark, self._index, state)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._scan(self._state()["parts"])

    def _state(self) -> dict:
        if self.exists():
            return files.read_json(self._spark, self._index)
        return {"last_batch": -1, "buckets": _FIRST_BUCKETS, "parts": []}

    def _scan(self, parts: Iterable[dict], *extra_paths: str) -> DataFrame:
        paths = [f"{self._location}/{part['name']}" for part in parts]
        return self._spark.read.schema(self._schema).parquet(*paths, *extra_paths)

    def _bucket(self, buckets: int) -> Column:
        """Compute the bucket ID to match Spark's hash partitioning, so one task combines and writes each bucket."""
        return F.pmod(F.hash(*self._keys), F.lit(buckets))

    def _merge(self, changes_path: str, buckets: int, parts: list[dict]) -> dict:
        """Rewrite the buckets affected by the rows at ``changes_path``, or all if the bucket count must double."""
        affected = {
            bucket
            for (bucket,) in self._scan([], changes_path)
            .select(self._bucket(buckets))
            .distinct()
            .collect()
        }
        total_bytes = files.size_in_bytes(self._spark, changes_path) + sum(
            part["bytes"] for part in parts
        )
        while total_bytes > buckets * BUCKET_BYTES:
            affected, buckets = range(buckets), 2 * buckets

        part_name = f"part-{uuid.uuid4().hex}"
        df = self._scan(
            (part for part in parts if part["bucket"] in affected), changes_path
        )
        combined = self._combine(df.repartition(buckets, *self._keys)).withColumn(
            "bucket", self._bucket(buckets)
        )
        combined.write.partitionBy("bucket").parquet(f"{self._location}/{part_name}")

        bucket_dirs = files.names(self._spark, f"{self._location}/{part_name}/bucket=*")
        avg_bytes = files.size_in_bytes(
            self._spark, f"{self._location}/{part_name}"
        ) // max(len(bucket_dirs), 1)
        new_parts = [
            {
                "name": f"{part_name}/{name}",
                "bucket": int(name.split("=")[1]),
                "bytes": avg_bytes,
            }
            for name in bucket_dirs
        ]
        return {
            "buckets": buckets,
            "parts": [part for part in parts if part["bucket"] not in affected]
            + new_parts,
        }


def open_totals_table(
    spark: SparkSession, location: str, schema: str, keys: Sequence[str]
) -> KeyedTable:
    """Open a table of running totals, where each upsert adds to every non-key column."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in keys)
        )

    return KeyedTable(spark, location, schema, keys, sum_by_key)
