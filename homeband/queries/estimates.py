"""Approximate statistics computed in a single scan."""

from pyspark.sql import DataFrame, SparkSession

from homeband.operators import sketches
from homeband.queries.text import description_lemmas
from homeband.sources.tables import load


def approx_fill_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate medians for imputation with a rank error of at most 0.1%."""
    return sketches.approx_medians(load(spark, sf_dir, "listings"))


def approx_column_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each column's cardinality to assess one-hot width and duplication before training."""
    return sketches.approx_cardinalities(load(spark, sf_dir, "listings"))


def approx_frequent_lemmas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lemmas with a frequency of at least 0.5% as candidates for the keyword and stop word lists."""
    return sketches.approx_frequent_lemmas(description_lemmas(spark, sf_dir))
