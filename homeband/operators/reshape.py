"""Helpers for unpivoting and aggregating multiple columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_values(
    df: DataFrame, value_exprs: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``value_exprs`` into ``name`` and ``value`` columns, retaining the ``keep`` columns."""
    wide_df = df.select(*keep, *value_exprs.values()).toDF(*keep, *value_exprs)
    return wide_df.unpivot(list(keep), list(value_exprs), "name", "value")


def aggregate_each(
    df: DataFrame,
    value_exprs: Mapping[str, Column],
    aggregates: Sequence[str],
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute the SQL ``aggregates`` of ``value`` per group and ``name`` in ``value_exprs``.

    A separate set of aggregates per expression would be too wide for Spark's code generation. The
    expressions are therefore stacked and grouped by index, which is cheaper to hash than their name.
    """
    stacked = df.select(
        "*", F.posexplode(F.array(*value_exprs.values())).alias("_entry", "value")
    )
    aggregated = stacked.groupBy(*group_columns, "_entry").agg(*map(F.expr, aggregates))
    return aggregated.withColumn(
        "_entry", F.get(F.lit(list(value_exprs)), "_entry")
    ).withColumnRenamed("_entry", "name")
