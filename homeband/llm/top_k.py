"""Exact maximum inner product search by norm-bucketed retrieval (Teflioudi, Gemulla and Mykytiuk, 2015).

Candidates are partitioned into bands by norm quantile, and queries into blocks; both have a bounded size.
Every block first searches the highest-norm band, which gives each query a score threshold. A query is then routed only
to the bands whose norms are large enough to reach that threshold. Within a band, each bucket converts the score to a
local cosine threshold and prunes by coordinates when it is high and by norm otherwise. The remaining candidates get
exact integer scores, so the result matches a brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeband.session import staged

BUCKET_ROWS = 1024
FOCUS_COORDINATES = 8
COORDINATE_PRUNING_COSINE = 0.9

_QUERY_BATCH_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-7
_NO_SCORE = np.iinfo(np.int64).min + 1
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = 1 << 21
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, excluding the query's own id.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Both inputs need ``vec_id`` and an
    integer array ``vector``; other columns are ignored. A task holds about ``block_cells`` components of each input.
    Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all.

    Rows with a null id, vector or component are dropped, as are vectors with a squared norm of 2^62 or more, whose
    scores could overflow. Lower-dimensional vectors, including empty ones, are zero-padded. Duplicate candidates are
    ranked separately, while queries are deduplicated by id, keeping the lexicographically smallest vector. If either
    input is empty, so is the output.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_df = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    query_df = staged(query_df.withColumn("length", _l2_norm()))
    n_blocks = _block_count(query_df, block_cells)
    query_df = query_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
    )

    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    banded_df = _partition_by_norm(
        _filter_valid_vectors(candidates),
        block_cells,
        math.ceil(parallelism / n_blocks),
    )
    band_stats = sorted(banded_df.groupBy("band").agg(F.max("length")).collect())
    bands = [band for band, _ in band_stats]
    max_norms = [norm for _, norm in band_stats]

    def search(routed_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
        replicas_df = candidate_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("long")))
        )
        tiles = routed_df.groupBy("block", "band").cogroup(
            replicas_df.drop("length").groupBy("block", "band")
        )
        return tiles.applyInArrow(
            lambda block, band: _search_tile(block, band, k), _HIT_SCHEMA
        )

    first_band = F.lit(bands[0] if bands else 0)
    unseeded_df = query_df.withColumns({"band": first_band, "floor": F.lit(_NO_SCORE)})
    seed_hits_df = staged(
        search(unseeded_df, banded_df.filter(F.col("band") == first_band))
    )
    kth_score = F.when(F.count("*") >= k, F.min("score")).alias("floor")
    seeded_df = query_df.join(
        seed_hits_df.groupBy(F.col("query_id").alias("vec_id")).agg(kth_score),
        "vec_id",
        "left",
    )
    seeded_df = seeded_df.withColumn("floor", F.coalesce("floor", F.lit(_NO_SCORE)))
    other_norms = F.lit(np.array(max_norms[1:], np.float64))
    other_bands = F.lit(np.array(bands[1:], np.int32))
    n_eligible = F.size(
        F.filter(
            other_norms,
            lambda x: x * F.col("length") * (1 + _ROUNDING_TOLERANCE) >= F.col("floor"),
        )
    )
    routed_df = seeded_df.withColumn(
        "band", F.explode(F.slice(other_bands, 1, n_eligible))
    )
    hits_df = seed_hits_df.union(
        search(routed_df, banded_df.filter(F.col("band") != first_band))
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _l2_norm() -> Column:
    return F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(F.col("vec_id").isNotNull() & (_l2_norm() < 2.0**31))


def _block_count(df: DataFrame, block_cells: int) -> int:
    n_rows, max_dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(n_rows * max(max_dim or 0, 1) / block_cells))


def _partition_by_norm(df: DataFrame, block_cells: int, min_bands: int) -> DataFrame:
    """Add each vector's norm as ``length`` and its norm quantile as ``band``, where band 0 has the largest norms.

    A small jitter lets a band boundary split vectors of equal norm, so that ties do not cause skew.
    """
    jitter = F.xxhash64(F.monotonically_increasing_id()) / 2.0**63 * _ROUNDING_TOLERANCE
    keyed_df = staged(
        df.withColumn("length", _l2_norm()).withColumn(
            "place", -(F.col("length") + 1) * (1 + jitter)
        )
    )
    n_bands = max(_block_count(keyed_df, block_cells), min_bands)
    splits = keyed_df.approxQuantile(
        "place", [band / n_bands for band in range(n_bands)], 0.1 / n_bands
    )[1:]
    if not splits:
        return keyed_df.drop("place").withColumn("band", F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(splits)), math.inf],
        inputCol="place",
        outputCol="band",
    )
    return (
        bucketizer.transform(keyed_df)
        .drop("place")
        .withColumn("band", F.col("band").cast("int"))
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield a matrix of row vectors for each column, zero-padded to a common dimension."""
    list_arrays = [column.combine_chunks() for column in columns]
    dims_per_column = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    max_dim = max(1, *(dims.max() for dims in dims_per_column))
    for vectors, dims in zip(list_arrays, dims_per_column):
        matrix = np.zeros((len(vectors), max_dim), np.int64)
        matrix[np.arange(max_dim) < dims[:, None]] = vectors.flatten().to_numpy()
        yield matrix


def _search_tile(block: pa.Table, band: pa.Table, k: int) -> pa.Table:
    """For each query in ``block``, return the top ``k`` candidates in ``band`` that score at least its ``floor``."""
    hits = [np.zeros((3, 0), np.int64)]
    if block.num_rows and band.num_rows:
        queries, vectors = _to_padded_matrices(block["vector"], band["vector"])
        query_ids, thresholds, vec_ids = (
            col.to_numpy() for col in (block["vec_id"], block["floor"], band["vec_id"])
        )
        order = np.lexsort((vec_ids, -np.linalg.norm(vectors, axis=1)))
        buckets = [
            Bucket.of(vec_ids[rows], vectors[rows])
            for rows in _chunks(order, BUCKET_ROWS)
        ]
        for rows in _chunks(np.arange(len(queries)), _QUERY_BATCH_SIZE):
            hits.append(
                _search_buckets(
                    buckets, query_ids[rows], queries[rows], thresholds[rows], k
                )
            )
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _chunks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(rows, range(size, len(rows), size))


def _search_buckets(
    buckets: list["Bucket"],
    ids: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Search the buckets in descending norm order, raising each query's threshold to its ``k``-th best score so far."""
    top_hits = np.zeros((3, 0), np.int64)
    kth_ids = np.full(len(ids), np.iinfo(np.int64).max)
    for bucket in buckets:
        query_idx, vec_ids, scores = hits = bucket.reaching(queries, thresholds)
        qualifies = (scores > thresholds[query_idx]) | (vec_ids <= kth_ids[query_idx])
        top_hits = np.hstack(
            [top_hits, hits[:, qualifies & (vec_ids != ids[query_idx])]]
        )
        top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
        rank = np.arange(top_hits.shape[1]) - np.searchsorted(top_hits[0], top_hits[0])
        queries_with_k_hits = top_hits[0, rank == k - 1]
        kth_ids[queries_with_k_hits], thresholds[queries_with_k_hits] = top_hits[
            1:, rank == k - 1
        ]
        top_hits = top_hits[:, rank < k]
    return np.stack([ids[top_hits[0]], top_hits[1], top_hits[2]])


@dataclass(frozen=True)
class Bucket:
    """Vectors with similar norms, sorted by descending norm."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Bucket":
        """Build a bucket from vectors that are already sorted by descending norm."""
        return cls(ids, vectors, np.linalg.norm(vectors, axis=1))

    def reaching(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return all hits scoring at least their query's threshold, as three rows: query index, vector id and score."""
        query_norms = np.linalg.norm(queries, axis=1)
        max_scores = query_norms * self.lengths[0]
        cosines = (
            np.divide(
                thresholds,
                max_scores,
                out=np.where(thresholds > 0, np.inf, -np.inf),
                where=max_scores > 0,
            )
            - _ROUNDING_TOLERANCE
        )
        use_coordinates = cosines >= COORDINATE_PRUNING_COSINE
        hits = [np.zeros((3, 0), np.int64)]
        for mask, prune in (
            (use_coordinates & (cosines <= 1), self._by_coordinates),
            (~use_coordinates, self._by_length),
        ):
            if len(rows := np.flatnonzero(mask)):
                columns = prune(
                    queries[rows] / np.maximum(query_norms[rows, None], 1),
                    cosines[rows],
                )
                products = self._products(queries[rows], columns, max_scores.max())
                row_idx, col_idx = np.nonzero(products >= thresholds[rows, None])
                scores = products[row_idx, col_idx].astype(np.int64)
                hits.append(
                    np.stack([rows[row_idx], self.ids[columns[col_idx]], scores])
                )
        return np.hstack(hits)

    def _by_length(self, _: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the indices of vectors whose norm could meet some query's threshold, assuming perfect alignment."""
        return np.flatnonzero(self.lengths >= max(cosines.min(), 0) * self.lengths[0])

    def _by_coordinates(
        self, directions: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return the indices of vectors whose direction is feasible on every focus coordinate of some query.

        If two directions are within an angle of each other, their angles to any axis differ by at most that angle.
        """
        normalized = (self.vectors / np.maximum(self.lengths[:, None], 1)).T
        feasible = np.ones((len(directions), len(self.ids)), bool)
        max_angle = np.arccos(cosines)
        for axis in np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES].T:
            angle = np.arccos(directions[np.arange(len(directions)), axis].clip(-1, 1))
            low = np.cos(np.minimum(angle + max_angle, np.pi))
            high = np.cos(np.maximum(angle - max_angle, 0))
            feasible &= (normalized[axis] >= low[:, None] - _ROUNDING_TOLERANCE) & (
                normalized[axis] <= high[:, None] + _ROUNDING_TOLERANCE
            )
        return np.flatnonzero(feasible.any(axis=0))

    def _products(
        self, queries: np.ndarray, columns: np.ndarray, max_score: float
    ) -> np.ndarray:
        """Compute the inner products of ``queries`` with the vectors indexed by ``columns``.

        float64 multiplies much faster than int64, and keeps every partial sum exact while scores stay below 2^52.
        """
        dtype = np.float64 if max_score < 2.0**52 else np.int64
        return queries.astype(dtype) @ self.vectors[columns].astype(dtype).T
