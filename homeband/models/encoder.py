"""Feature preprocessing that is fitted and saved with a forest, built from standard ``pyspark.ml`` stages."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame

from homeband.functions.bands import band_index
from homeband.models.locality import Octiles, repartition_by_z_order, estimate_octiles
from homeband.operators.encoding import ScalerStats, category_counts, fit_scales
from homeband.schema import BANDS, CATEGORICAL_INPUTS, FEATURES
from homeband.session import run_concurrently, materialize

VECTOR, LABEL = "_vector", "_label"

# Low enough to round away the floating-point noise that distributed summation order adds to the scaler statistics.
_SCALE_DIGITS = 9

# Tree training stores one value per row and slot, plus several per row and tree regardless of the slot count.
_CELLS_PER_PARTITION = 1 << 24
_ROWS_PER_PARTITION = 1 << 17
_SMALL_CLUSTER_CORES = 8

# Below this size, training time depends on node count rather than row count, so Z-ordering is not worth its cost.
_LARGE_TABLE_ROWS = 200_000


class NoTrainingRowsError(ValueError):
    """Raised when no listing is usable for training."""


class FeatureSlot(NamedTuple):
    """An element of the feature vector, with its ``name`` and source ``feature``."""

    name: str
    feature: str


@dataclass(frozen=True)
class TrainingSet:
    """Training rows as labelled vectors, with the ``encoder`` that was fitted on them."""

    encoder: PipelineModel
    slots: tuple[FeatureSlot, ...]
    classes: tuple[str, ...]
    vectors: DataFrame
    rows: int
    partitions: int
    octiles: Octiles


def encode_training_rows(
    df: DataFrame, features: Sequence[str] = FEATURES, fits_at_once: int = 1
) -> TrainingSet:
    """Fit standardization and one-hot encoding on trainable rows, then partition and encode them for tree training.

    Bootstrap sampling depends on partitioning and row order, so both are derived from the data alone and
    checkpointed: the same listings give the same forest regardless of file layout, cluster or failures.
    Fewer partitions are needed when ``fits_at_once`` forests share the cluster. Large tables are partitioned and
    sorted by Z-order, small ones by id.
    """
    band_counts, scales, indicators = run_concurrently(
        df.sparkSession,
        [
            lambda: dict(df.groupBy("price_range").count().collect()),
            lambda: fit_scales(
                df, [name for name in features if name not in CATEGORICAL_INPUTS]
            ),
            lambda: _fit_indicators(
                df, [name for name in features if name in CATEGORICAL_INPUTS]
            ),
        ],
    )
    num_rows = sum(band_counts.values())
    if not num_rows:
        raise NoTrainingRowsError(
            "No listing has both a price band and all features, so no model can be fitted."
        )
    encoder = PipelineModel(_build_stages(df, scales, indicators))
    slots = (*(FeatureSlot(name, name) for name in scales), *indicators)
    num_partitions = _partition_count(num_rows, len(slots), fits_at_once)
    octiles = (
        estimate_octiles(df, list(scales)) if num_rows >= _LARGE_TABLE_ROWS else {}
    )
    if octiles:
        partitioned_df = repartition_by_z_order(df, octiles, num_partitions)
    else:
        partitioned_df = df.repartition(num_partitions, "uid").sortWithinPartitions(
            "uid"
        )
    vectors = encoder.transform(partitioned_df).select(
        band_index("price_range").alias(
            LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": len(BANDS)}}
        ),
        VECTOR,
    )
    classes = tuple(band for band in BANDS if band in band_counts)
    return TrainingSet(
        encoder, slots, classes, materialize(vectors), num_rows, num_partitions, octiles
    )


def _partition_count(num_rows: int, num_slots: int, fits_at_once: int) -> int:
    """Return the number of fixed-size partitions. Each shuffles histograms per tree node, so small tables get few."""
    by_size = max(
        num_rows * num_slots / _CELLS_PER_PARTITION, num_rows / _ROWS_PER_PARTITION
    )
    return math.ceil(
        max(by_size, min(_SMALL_CLUSTER_CORES / fits_at_once, math.sqrt(num_rows) / 30))
    )


def _fit_indicators(df: DataFrame, columns: Sequence[str]) -> list[FeatureSlot]:
    """Return a one-hot slot for every category in the training data. The slots are stored with the model."""
    if not columns:
        return []
    return sorted(
        FeatureSlot(*row)
        for row in category_counts(df, columns)
        .select("feature_name", "column_name")
        .collect()
    )


def _build_stages(
    df: DataFrame, scales: Mapping[str, ScalerStats], indicators: Sequence[FeatureSlot]
) -> list[Transformer]:
    """Build the scaling, one-hot encoding and vector assembly stages.

    Missing numeric values are imputed with the mean, so rows that need no prediction pass through without an error.
    Null and unseen categories get the last index, whose indicator is dropped. The encoder marks the others as binary,
    which lets a tree split on even the rarest category; thresholds for continuous features come from a row sample.
    """
    categorical_cols = sorted({slot.feature for slot in indicators})
    select_exprs = [
        f"coalesce(nanvl({scale.apply_to(name, _SCALE_DIGITS)}, NULL), 0) AS _{name}"
        for name, scale in scales.items()
    ]
    select_exprs += [f"'{name}_' || {name} AS _{name}" for name in categorical_cols]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__")
    ]
    string_cols, index_cols, one_hot_cols = (
        [f"_{name}{suffix}" for name in categorical_cols]
        for suffix in ("", "_index", "_hot")
    )
    if categorical_cols:
        labels = [
            [slot.name for slot in indicators if slot.feature == name]
            for name in categorical_cols
        ]
        stages += [
            StringIndexerModel.from_labels(*args, "keep")
            for args in zip(labels, string_cols, index_cols)
        ]
        stages.append(
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols).fit(
                PipelineModel(stages).transform(df)
            )
        )
    return [
        *stages,
        VectorAssembler(
            inputCols=[*(f"_{name}" for name in scales), *one_hot_cols],
            outputCol=VECTOR,
        ),
    ]
