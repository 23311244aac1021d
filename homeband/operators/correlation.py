"""Correlations between numeric features and the price band."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeband.functions.bands import band_code, is_valid_band
from homeband.operators.ranking import with_position
from homeband.operators.reshape import aggregate_each


def price_correlations(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's Pearson correlation with the band code over the ``pairs`` where both are non-null.

    The correlation is null if either variable is constant. This is detected by comparing min and max, since
    floating-point summation error can give a constant column a tiny nonzero variance.
    """
    encoded_df = df.filter(is_valid_band("price_range")).withColumn(
        "code", band_code("price_range")
    )
    paired_code = "IF(value IS NULL, NULL, code)"
    has_variance = (
        f"min(value) < max(value) AND min({paired_code}) < max({paired_code})"
    )
    pearson = f"try_divide(covar_pop(value, code), stddev_pop(value) * stddev_pop({paired_code}))"
    aggregates = [
        "count(value) AS pairs",
        f"IF({has_variance}, nanvl({pearson}, NULL), NULL) AS correlation",
    ]
    values = {name: F.expr(f"double({name})") for name in features}
    return aggregate_each(encoded_df, values, aggregates, group_cols).withColumnRenamed(
        "name", "feature"
    )


def ranked_price_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank non-null correlations in descending order, breaking ties within rounding error by feature name."""
    correlations_df = price_correlations(df, features).filter("correlation IS NOT NULL")
    keyed_df = correlations_df.withColumn("falling", -F.round("correlation", 12))
    ranked_df = with_position(keyed_df, ["falling", "feature"], "place")
    return ranked_df.selectExpr(
        *correlations_df.columns, "int(place + 1) AS correlation_rank"
    )


def means_by_label(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean per raw label, excluding unlabeled listings."""
    return (
        df.filter("price_range IS NOT NULL")
        .groupBy("price_range")
        .agg(
            F.expr("count(*) AS listing_count"),
            *(F.expr(f"avg({name}) AS {name}") for name in features),
        )
    )
