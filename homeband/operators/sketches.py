"""Single-pass approximations for statistics that are too expensive to compute exactly.

Each task builds fixed-size sketches. Their total size still grows with the number of tasks, so they are
merged in two stages: first within groups of partitions, then across the groups.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.operators.cleaning import with_model_values
from homeband.operators.profiling import without_nan
from homeband.schema import NUMERIC_INPUTS

_MERGE_GROUPS = 256
_HLL_LG_CONFIG_K = 14


def approx_medians(listings: DataFrame, sketch_size: int = 8192) -> DataFrame:
    """Estimate each numeric input's median with KLL sketches; the default size keeps rank error within 0.1%."""
    inputs = with_model_values(
        listings.select([name for name in NUMERIC_INPUTS if name in listings.columns])
    )
    sketches = _sketch_columns(
        inputs, f"kll_sketch_agg_double({{}}, {sketch_size:d})", "kll_merge_agg_double"
    )
    median_expr = "IF(present > 0, kll_sketch_get_quantile_double(sketch, 0.5), NULL)"
    return sketches.selectExpr(
        "column_name", "present", f"{median_expr} AS approx_median"
    )


def approx_cardinalities(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog sketches, typically within 1%."""
    hash_exprs = [
        f"IF(`{name}` IS NULL, NULL, xxhash64(`{name}`)) AS `{name}`"
        for name in df.columns
    ]
    sketch_template = f"hll_sketch_agg({{}}, {_HLL_LG_CONFIG_K})"
    sketches = _sketch_columns(
        without_nan(df).selectExpr(hash_exprs), sketch_template, "hll_union_agg"
    )
    return sketches.selectExpr(
        "column_name", "present", "hll_sketch_estimate(sketch) AS approx_distinct"
    )


def approx_frequent_lemmas(
    texts: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the ``lemmas`` with a relative frequency of at least ``min_support``, using frequent-item sketches.

    The count error is below half the ``tolerance``, as a fraction of all lemmas. Every lemma that reaches
    ``min_support`` is returned, and none that falls short of it by ``tolerance``. The long tail of
    rare words is never shuffled.
    """
    if not 0 < tolerance < min_support:
        raise ValueError(
            f"The tolerance must be positive and below the share, not {tolerance}."
        )
    max_items_tracked = math.ceil(10 / tolerance)
    top_k = math.ceil(1 / (min_support - tolerance))
    return (
        texts.select(F.explode_outer("lemmas").alias("lemma"))
        .groupBy(_merge_group())
        .agg(
            F.expr("count(lemma) AS lemmas"),
            F.expr(
                f"approx_top_k_accumulate(lemma, {max_items_tracked}) FILTER (WHERE lemma IS NOT NULL) AS sketch"
            ),
        )
        .filter("lemmas > 0")
        .groupBy(F.lit("all"))
        .agg(
            F.expr("sum(lemmas) AS total_lemmas"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (lemma, approx_occurrences)",
            "total_lemmas",
        )
        .filter(
            F.col("approx_occurrences")
            >= (min_support - tolerance / 2) * F.col("total_lemmas")
        )
    )


def _merge_group() -> Column:
    return F.expr(f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")


def _sketch_columns(
    df: DataFrame, sketch_template: str, merge_function: str
) -> DataFrame:
    """Compute each column's non-null count (``present``) and ``sketch`` with the given build and merge aggregates."""
    partial_aggs = [
        F.expr(
            f"struct(count(`{name}`), {sketch_template.format(f'`{name}`')}) AS `{name}`"
        )
        for name in df.columns
    ]
    final_aggs = ", ".join(
        f"struct('{name}' AS column_name, coalesce(sum(`{name}`.col1), 0) AS present, {merge_function}(`{name}`.col2) AS sketch)"
        for name in df.columns
    )
    return (
        df.groupBy(_merge_group())
        .agg(*partial_aggs)
        .selectExpr(f"inline(array({final_aggs}))")
    )
