"""Random forest training with ``pyspark.ml``."""

import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from statistics import median

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from homeband.models.encoder import LABEL, VECTOR, TrainingSet
from homeband.schema import SEED

MAX_TREE_DEPTH = 30
MAX_CONCURRENT_FITS = 8
PROBABILITY_COLUMN = "_probability"

SETTING_SCHEMA = (
    "trees int, max_depth int, min_leaf int, min_split int, bootstrap boolean"
)

# Heap memory that a fit needs per potential leaf, including headroom.
_BYTES_PER_LEAF = 1000

# Training caches about 2 KB per row on the executors. Above this limit, each tree level would reread it from disk.
_CACHED_ROWS_PER_CORE = 250_000

# Up to this depth, traversing a tree from the root is cheaper than caching each row's node id on disk.
_SHALLOW_TREE_DEPTH = 10

# With this many categories or more, Spark uses one histogram per feature instead of testing subsets for every row.
_ORDERED_CATEGORIES = 6


@dataclass(frozen=True)
class ForestSetting:
    """Random forest hyperparameters. A ``max_depth`` of None means Spark's maximum of 30 levels."""

    trees: int = 100
    max_depth: int | None = 10
    min_leaf: int = 1
    min_split: int = 2
    bootstrap: bool = True

    def __post_init__(self):
        if (self.max_depth or 0) > MAX_TREE_DEPTH:
            raise ValueError(
                f"Spark grows trees of at most {MAX_TREE_DEPTH} levels, not {self.max_depth}."
            )

    def choices(self) -> dict:
        """Return the five hyperparameters in ``SETTING_SCHEMA`` order."""
        return asdict(self)

    def in_effect(self) -> "ForestSetting":
        """Return the effective setting in Spark, for any row count. Settings that give the same forest become equal.

        Spark has no ``min_split``. A minimum leaf size of half that value also prevents smaller nodes from splitting.
        """
        min_leaf = max(self.min_leaf, math.ceil(self.min_split / 2))
        max_depth = MAX_TREE_DEPTH if self.max_depth is None else self.max_depth
        return replace(
            self, max_depth=max_depth, min_leaf=min_leaf, min_split=2 * min_leaf
        )

    def most_leaves(self, num_rows: int) -> float:
        """Return an upper bound on the forest's leaf count, which drives training time and memory use."""
        effective = self.in_effect()
        return effective.trees * min(
            2**effective.max_depth, num_rows / effective.min_leaf
        )


def max_cached_fits(spark: SparkSession, num_rows: int) -> int:
    """Return how many fits on ``num_rows`` rows the executors should cache concurrently (at least one)."""
    return max(
        1,
        _CACHED_ROWS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(num_rows, 1),
    )


def concurrent_fits(training: TrainingSet, settings: Iterable[ForestSetting]) -> int:
    """Return the number of concurrent fits that saturates the cluster, capped by driver heap and executor cache."""
    spark = training.vectors.sparkSession
    max_forest_bytes = (
        max(setting.most_leaves(training.rows) for setting in settings)
        * _BYTES_PER_LEAF
    )
    max_fits_in_heap = int(
        spark._jvm.java.lang.Runtime.getRuntime().maxMemory() // max_forest_bytes
    )
    fits_to_saturate = math.ceil(
        4 * spark.sparkContext.defaultParallelism / training.partitions
    )
    return max(
        1,
        min(
            MAX_CONCURRENT_FITS,
            fits_to_saturate,
            max_fits_in_heap,
            max_cached_fits(spark, training.rows),
        ),
    )


def fit_forest(
    training: TrainingSet, setting: ForestSetting, seed: int = SEED
) -> RandomForestClassificationModel:
    """Fit a random forest with the given hyperparameters."""
    effective = setting.in_effect()
    classifier = RandomForestClassifier(
        featuresCol=VECTOR,
        labelCol=LABEL,
        rawPredictionCol="_votes",
        probabilityCol=PROBABILITY_COLUMN,
        predictionCol="_class",
        numTrees=effective.trees,
        maxDepth=effective.max_depth,
        minInstancesPerNode=effective.min_leaf,
        bootstrap=effective.bootstrap,
        featureSubsetStrategy="sqrt",
        seed=seed,
        cacheNodeIds=effective.max_depth > _SHALLOW_TREE_DEPTH
        or _can_cache_node_ids(training, effective.trees),
        checkpointInterval=16,
    )
    return classifier.fit(_with_ordered_indicators(training))


def _can_cache_node_ids(training: TrainingSet, num_trees: int) -> bool:
    """Return whether the node ids for every row and tree fit in executor memory. Caching does not change the forest.

    Each row then needs one int per slot and three per tree: its bootstrap count and its node id at two levels.
    """
    status_tracker = (
        training.vectors.sparkSession.sparkContext._jsc.sc().statusTracker()
    )
    storage_bytes = [
        executor.totalOnHeapStorageMemory()
        for executor in status_tracker.getExecutorInfos()
    ]
    # On a cluster, the executor list also includes the driver, which caches no rows.
    capacity_bytes = (
        median(storage_bytes) * max(1, len(storage_bytes) - 1)
        if storage_bytes
        else math.inf
    )
    return 4 * (len(training.slots) + 3 * num_trees) * training.rows <= capacity_bytes


def _with_ordered_indicators(training: TrainingSet) -> DataFrame:
    """Declare unused categories for each indicator in the vector metadata, so Spark finds the same splits faster.

    Spark rejects more categories than rows. On such small inputs it tries every value, so numeric indicators suffice.
    """
    metadata = training.vectors.schema[VECTOR].metadata["ml_attr"]
    attrs = dict(metadata["attrs"])
    if indicators := attrs.pop("binary", None):
        if training.rows >= _ORDERED_CATEGORIES:
            attrs["nominal"] = [
                attr | {"num_vals": _ORDERED_CATEGORIES} for attr in indicators
            ]
        else:
            attrs["numeric"] = attrs.get("numeric", []) + indicators
    return training.vectors.withMetadata(
        VECTOR, {"ml_attr": metadata | {"attrs": attrs}}
    )
