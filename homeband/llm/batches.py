"""Running NumPy over the texts of a task, a slice at a time."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SLICE_BYTES = 512 << 10


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark send rows to Python a few megabytes at a time, unless the session sets a limit of its own.

    Spark's default lets a batch of documents reach 64 MB, of which a task holds several copies outside the heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, _BATCH_BYTES)


def map_texts(
    text: Column, compute: Callable[[pa.Array], Mapping], schema: str | StructType
) -> Column:
    """A struct column from ``compute``, which gets whole texts (null as empty) and gives an array per field."""
    limit_arrow_batch_size(SparkSession.active())
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = list(to_arrow_type(struct))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_bytes(batch):
                computed = compute(batch[rows].fill_null(""))
                columns = [
                    pa.array(computed[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    apply.__name__ = getattr(compute, "func", compute).__name__
    # Without the mark, a filter on the result would make Spark run the function a second time.
    return F.arrow_udf(apply, struct).asNondeterministic()(text.cast("string"))


def slice_by_bytes(texts: pa.Array, size: int = _SLICE_BYTES) -> list[slice]:
    """Consecutive rows with about ``size`` bytes of text. No text is cut, so a longer one makes its slice longer."""
    filled = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // size
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(cuts) if stop > start]


def to_utf8_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``strings`` end to end, and the bounds of each string in them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin when laid end to end, followed by where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers or flags between each two bounds."""
    return np.diff(sizes_to_offsets(values)[bounds])


def matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    """Which of the strings hold a match of an RE2 pattern."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mixing of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Tokens:
    """The tokens of some texts, end to end, as ``ids`` into a ``vocabulary`` of the distinct ones.

    Text ``i`` has the tokens from ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` and ``ends`` are byte positions
    in the texts laid end to end. Whatever depends on spelling alone is worked out once, on the vocabulary.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, standing_alone: np.ndarray | None = None
    ) -> "Tokens":
        """Split into words. ``standing_alone`` flags the ASCII bytes, out of 256, that are tokens of their own."""
        data, text_bounds = to_utf8_buffer(texts)
        solid = (data != 32) & ((data < 9) | (data > 13))
        edges = np.ones(len(data) + 1, bool)
        edges[1:-1] = solid[1:] != solid[:-1]
        edges[text_bounds] = True
        if standing_alone is not None:
            alone = standing_alone[data]
            edges[:-1] |= alone
            edges[1:] |= alone
        starts = np.flatnonzero(edges[:-1] & solid)
        ends = np.flatnonzero(edges[1:] & solid) + 1
        buffers = pa.py_buffer(sizes_to_offsets(ends - starts)), pa.py_buffer(
            data[solid]
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary, ids, np.searchsorted(starts, text_bounds), starts, ends
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each token is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def totals(self, per_entry: np.ndarray) -> np.ndarray:
        """Each text's sum of a number that is given per vocabulary entry."""
        return segment_sums(per_entry[self.ids], self.bounds)
