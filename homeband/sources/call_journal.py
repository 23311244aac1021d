"""A journal of paid API calls, written incrementally by tasks so reruns and task retries do not repeat them."""

import json
import posixpath
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

CALL_SCHEMA = "prompt_key string, called_at timestamp_ntz, reply string, error string"

_ARROW_FIELDS = {
    "prompt_key": pa.string(),
    "called_at": pa.timestamp("us"),
    "reply": pa.string(),
    "error": pa.string(),
}
_HALT_MARKER = "_halted"


@dataclass(frozen=True)
class CallJournal:
    """One run's calls, stored by batch under ``uri``, which must be accessible to PyArrow on every executor."""

    uri: str

    def read(self, batch_id: int) -> list[dict]:
        """Return the recorded calls for a batch, ignoring lines truncated by an interrupted write."""
        file_system, batch_dir = self._place(str(batch_id))
        calls = []
        for file_info in file_system.get_file_info(
            fs.FileSelector(batch_dir, allow_not_found=True)
        ):
            if file_info.extension == "jsonl":
                with file_system.open_input_stream(file_info.path) as stream:
                    calls += map(json.loads, stream.read().split(b"\n")[:-1])
        return calls

    def writer(self, batch_id: int) -> Callable[[list[dict]], None]:
        """Return a function that synchronously writes calls to the journal as JSON Lines.

        On a local file system, each writer appends to its own file. Elsewhere, each write creates a new file
        because object stores do not support appends.
        """
        file_system, batch_dir = self._place(str(batch_id))
        file_system.create_dir(batch_dir)
        path_prefix = posixpath.join(batch_dir, uuid.uuid4().hex)
        part_numbers = count()

        def write_calls(calls: list[dict]) -> None:
            if isinstance(file_system, fs.LocalFileSystem):
                stream = file_system.open_append_stream(f"{path_prefix}.jsonl")
            else:
                stream = file_system.open_output_stream(
                    f"{path_prefix}-{next(part_numbers)}.jsonl"
                )
            with stream:
                stream.write(
                    "".join(f"{json.dumps(call)}\n" for call in calls).encode()
                )

        return write_calls

    def halt(self) -> None:
        """Write a marker file that signals all tasks in the run to stop making calls."""
        file_system, path = self._place(_HALT_MARKER)
        file_system.open_output_stream(path).close()

    def is_halted(self) -> bool:
        file_system, path = self._place(_HALT_MARKER)
        return file_system.get_file_info(path).is_file

    @cached_property
    def _root(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def _place(self, name: str) -> tuple[fs.FileSystem, str]:
        file_system, root_dir = self._root
        return file_system, posixpath.join(root_dir, name)


def calls_to_arrow(calls: list[dict]) -> pa.Table:
    """Convert calls to an Arrow table matching ``CALL_SCHEMA``, parsing the journal's ISO timestamp strings."""
    return pa.Table.from_pylist(
        calls, pa.schema(dict.fromkeys(_ARROW_FIELDS, pa.string()))
    ).cast(pa.schema(_ARROW_FIELDS))


def read_recorded_calls(spark: SparkSession, journal_dir: str) -> DataFrame:
    """Read all complete records in ``journal_dir``, including Parquet files written by earlier library versions."""
    reader = spark.read.schema(CALL_SCHEMA).option("recursiveFileLookup", True)
    json_calls = reader.json(
        journal_dir, pathGlobFilter="*.jsonl", mode="DROPMALFORMED"
    )
    return json_calls.unionByName(
        reader.parquet(journal_dir, pathGlobFilter="*.parquet")
    )
