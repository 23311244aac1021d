"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated after few random splits are anomalous.

Split features are sampled in proportion to their range (Guha et al., 2016), so features must be on the same scale.
Without this weighting, the smallest deviation from a value that most rows share would count as much as the largest.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.llm.frames import bounded_sample

_TREE_SCHEMA = (
    "tree bigint, feature array<bigint>, cut array<double>, path array<double>"
)


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per row of the arrays, with the children of node ``i`` at ``2i + 1`` and ``2i + 2``.

    ``path`` holds the path length of each leaf, normalized by the tree's expected path length.
    """

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        key: Sequence[str],
        num_trees: int = 100,
        rows_per_tree: int = 256,
        seed: int = 42,
    ) -> "IsolationForest":
        """Fit the trees in parallel on the array column ``point``, each on a subsample of one shared sample.

        As in the paper, each tree is trained on about ``rows_per_tree`` rows. ``key`` identifies rows for sampling.
        """
        depth = max(1, math.ceil(math.log2(rows_per_tree)))
        sample = bounded_sample(points, num_trees * rows_per_tree, key, seed)
        trees_per_row = min(
            num_trees, round(num_trees * rows_per_tree / max(sample.count(), 1))
        )
        tree_ids = F.sequence(F.lit(1), F.lit(num_trees))
        hashes = F.transform(
            tree_ids, lambda n: F.struct(F.xxhash64(*key, n), n.alias("n"))
        )
        assigned = sample.select(
            "point",
            F.explode(F.slice(F.sort_array(hashes)["n"], 1, trees_per_row)).alias(
                "tree"
            ),
        )

        def fit_tree(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            rng = np.random.default_rng([seed, group_key[0].as_py()])
            feature, cut, path = _grow_tree(
                _to_matrix(rows["point"].combine_chunks()), depth, rng
            )
            return pa.table(
                {
                    "tree": [group_key[0].as_py()],
                    "feature": [feature],
                    "cut": [cut],
                    "path": [path],
                }
            )

        trees = sorted(
            assigned.groupBy("tree").applyInArrow(fit_tree, _TREE_SCHEMA).collect()
        )
        return cls(
            *(
                np.array([tree[field] for tree in trees])
                for field in ("feature", "cut", "path")
            )
        )

    def score(self, point: Column) -> Column:
        """Return the anomaly score of an array of doubles: near 1 for clear outliers, 0.5 or less for inliers."""

        def anomaly(points: pa.Array) -> pa.Array:
            return pa.array(self.anomaly(_to_matrix(points)))

        return F.arrow_udf(anomaly, "double").asNondeterministic()(point)

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return the anomaly score of each row of a matrix, or 0.5 if the forest was fitted on no rows."""
        if not len(self.cut):
            return np.full(len(points), 0.5)
        num_trees, num_internal = self.cut.shape
        row, tree = np.ogrid[: len(points), :num_trees]
        node = np.zeros((len(points), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (points[row, self.feature[tree, node]] > self.cut[tree, node])
            )
        return 2.0 ** -self.path[tree, node - num_internal].mean(axis=1)


def expected_path_length(num_rows: int) -> float:
    """Return the mean depth at which random splits isolate one of ``num_rows`` rows."""
    return 2 * sum(1 / size for size in range(2, num_rows + 1))


def _to_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)


def _grow_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Build one tree. Unsplittable nodes keep an infinite threshold, sending all rows left at no path length cost."""
    num_internal = 2**depth - 1
    feature = np.zeros(num_internal, np.int64)
    cut = np.full(num_internal, np.inf)
    nodes = [(points, 0)]
    for node in range(num_internal):
        rows, splits = nodes[node]
        if len(rows) and (ranges := np.ptp(rows, axis=0)).any():
            feature[node] = rng.choice(len(ranges), p=ranges / ranges.sum())
            cut[node] = rng.uniform(
                rows[:, feature[node]].min(), rows[:, feature[node]].max()
            )
            splits += 1
        right_mask = rows[:, feature[node]] > cut[node]
        nodes += [(rows[~right_mask], splits), (rows[right_mask], splits)]
    norm = expected_path_length(len(points))
    path = [
        (splits + expected_path_length(len(rows))) / norm if norm else 1.0
        for rows, splits in nodes[num_internal:]
    ]
    return feature, cut, np.array(path)
