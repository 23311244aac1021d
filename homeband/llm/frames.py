"""DataFrame helpers whose temporary columns never collide with the caller's column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.operators.joins import can_broadcast
from homeband.session import releasing_scratch, staged


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a name that no column of ``df`` starts with, so it is also safe to use as a prefix."""
    while any(name.lower().startswith(prefix.lower()) for name in df.columns):
        prefix += "_"
    return prefix


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Otherwise joins shuffle it as usual."""
    return F.broadcast(df) if can_broadcast(df) else df


def bounded_sample(
    df: DataFrame, max_rows: int, key: Sequence[str], seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct ``key`` values, one row each. The keys chosen do not depend on partitioning.

    Only the lowest hashes are ranked, so the shuffle is limited to about ``2 * max_rows`` hashes and the sampled rows.
    """
    key_hash = F.xxhash64(F.lit(seed), *key)
    hash_col = unique_column_name(df, "draw")
    with releasing_scratch(df.sparkSession):
        hashes_df = staged(df.select(key_hash.alias(hash_col)))
        fraction = (2 * max_rows + 100) / max(
            hashes_df.agg(F.approx_count_distinct(hash_col)).first()[0], 1
        )
        lowest_df = (
            hashes_df.filter(F.col(hash_col) / 2.0**64 + 0.5 <= fraction)
            .distinct()
            .orderBy(hash_col)
            .limit(max_rows)
        )
        max_hash = lowest_df.agg(F.max(hash_col)).first()[0]
    return (
        df.withColumn(hash_col, key_hash)
        .filter(F.col(hash_col) <= F.lit(max_hash))
        .dropDuplicates([hash_col])
        .drop(hash_col)
    )


def get_valid_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping null ids, other values and ids with conflicting labels."""
    typed_df = labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
    by_doc = typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id")
    return (
        by_doc.agg(F.min("label").alias("label"), F.max("label").alias("top"))
        .filter("label = top")
        .drop("top")
    )
