"""Sum a model's predicted probabilities by group, for a small number of large groups.

A random forest predicts the mean of its leaves' band probabilities, so the sum only needs each group's row count per
leaf. Tasks compute these counts with bitmaps, evaluating 64 rows per operation, and Spark aggregates the partial sums.
Every tree scores every row, so the sums match those of ``PriceModel.predict`` up to floating-point error.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeband.models.price_model import PriceModel
from homeband.schema import BANDS, CATEGORICAL_INPUTS
from homeband.session import releasing_scratch, new_scratch_path

_BATCH_ROWS = 1 << 19

# Bitmap counting scales with node count and prediction with tree depth, so larger forests fall back to prediction.
_MAX_NODES = 1_000_000


def probability_totals(model: PriceModel, df: DataFrame, group_col: str) -> DataFrame:
    """Return the ``scored`` row count and ``totals`` in band order per ``group_col``, a non-null int column."""
    if model.pipeline.stages[-1].totalNumNodes <= _MAX_NODES:
        partials_df = _compute_partial_totals(model, df, group_col)
    else:
        partials_df = model.predict(df).selectExpr(
            group_col, "1L AS scored", "probabilities AS totals"
        )
    totals = F.array(*(F.sum(F.col("totals")[index]) for index in range(len(BANDS))))
    return partials_df.groupBy(group_col).agg(
        F.sum("scored").alias("scored"), totals.alias("totals")
    )


def _compute_partial_totals(
    model: PriceModel, df: DataFrame, group_col: str
) -> DataFrame:
    """Compute totals per partition chunk. Task functions are nested so executors need not import the package."""
    spark = df.sparkSession
    standardizer = model.pipeline.stages[0]
    forest = model.pipeline.stages[-1]
    trees = spark.sparkContext.broadcast(_extract_trees(spark, forest))
    chunk_size = _BATCH_ROWS
    slot_names = pa.array([slot.name for slot in model.slots])
    feature_cols = [f"_{slot.feature}" for slot in model.slots]
    categorical_cols = [f"_{name}" for name in CATEGORICAL_INPUTS]

    def aggregate_chunk(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.Table.from_batches(batches)
        keys, sizes = np.unique(chunk[group_col].to_numpy(), return_counts=True)
        # Each group gets one matrix row, padded to whole 64-bit words. The padding is masked out.
        offsets = np.arange(-(-sizes.max() // 64) * 64)
        sorted_positions = (np.cumsum(sizes) - sizes)[:, None] + offsets
        row_indices = np.argsort(chunk[group_col].to_numpy(), kind="stable").take(
            sorted_positions, mode="clip"
        )
        encoded_cols = {
            name: (
                pc.index_in(chunk[name], slot_names).fill_null(-1)
                if name in categorical_cols
                else chunk[name]
            )
            for name in set(feature_cols)
        }
        values = {
            name: column.to_numpy()[row_indices]
            for name, column in encoded_cols.items()
        }

        def pack_bitmap(flags: np.ndarray) -> np.ndarray:
            return np.packbits(flags, axis=1).view(np.uint64)

        @lru_cache(maxsize=1024)
        def evaluate_split(slot: int, threshold: float) -> np.ndarray:
            name = feature_cols[slot]
            return pack_bitmap(
                values[name] != slot
                if name in categorical_cols
                else values[name] <= threshold
            )

        root_mask = pack_bitmap(offsets < sizes[:, None])
        totals = 0
        for nodes, probabilities in trees.value:
            leaf_counts = np.zeros((len(nodes), len(keys)), np.uint32)
            stack = [(0, root_mask)]
            while stack:
                node, node_mask = stack.pop()
                slot, threshold, low_child, high_child = nodes[node]
                if low_child < 0:
                    np.add.reduce(
                        np.bitwise_count(node_mask), axis=1, out=leaf_counts[node]
                    )
                else:
                    low_mask = node_mask & evaluate_split(slot, threshold)
                    stack += (low_child, low_mask), (high_child, node_mask ^ low_mask)
            totals += np.einsum("ng,nb->gb", leaf_counts, probabilities)
        return pa.record_batch(
            {
                group_col: keys,
                "scored": sizes,
                "totals": (totals / len(trees.value)).tolist(),
            }
        )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield aggregate_chunk(buffer)
                buffer = []
        if buffer:
            yield aggregate_chunk(buffer)

    standardized_df = standardizer.transform(df).select(
        group_col, *dict.fromkeys(feature_cols)
    )
    return standardized_df.mapInArrow(
        aggregate_partition, f"{group_col} int, scored bigint, totals array<double>"
    )


def _extract_trees(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[tuple[list[tuple], np.ndarray]]:
    """Return each tree's (slot, threshold, low child, high child) nodes, root first, and their band probabilities."""
    swap_condition = "split.numCategories > 0 AND array_contains(split.leftCategoriesOrThreshold, 1D)"
    field_exprs = {
        "slot": "split.featureIndex",
        "threshold": "get(split.leftCategoriesOrThreshold, 0)",
        "low": f"IF({swap_condition}, rightChild, leftChild)",
        "high": f"IF({swap_condition}, leftChild, rightChild)",
    }
    with releasing_scratch(spark):
        path = new_scratch_path(spark, "forest")
        forest.save(path)
        raw_nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        nodes_df = raw_nodes_df.withColumns(
            {name: F.expr(expr) for name, expr in field_exprs.items()}
        )
        nodes = nodes_df.select("treeID", "id", "impurityStats", *field_exprs).toArrow()
    trees = []
    for tree_id in range(forest.getNumTrees):
        tree = nodes.filter(pc.equal(nodes["treeID"], tree_id)).sort_by("id")
        counts = (
            pc.list_flatten(tree["impurityStats"]).to_numpy().reshape(len(tree), -1)
        )
        # A tree with an empty bootstrap sample does not contribute to predictions.
        if counts.any():
            probabilities = counts / counts.sum(axis=1, keepdims=True)
            trees.append(
                (
                    list(zip(*(tree[name].to_pylist() for name in field_exprs))),
                    probabilities,
                )
            )
    return trees
