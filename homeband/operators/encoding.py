"""Standard scaling and one-hot encoding, fitted on training data and applied to any listings."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.functions.numbers import finite_or_null, all_not_null
from homeband.operators.joins import join_dimension
from homeband.operators.ranking import with_position
from homeband.operators.reshape import aggregate_each
from homeband.schema import CATEGORICAL_INPUTS, NUMERIC_FEATURES


class ScalerStats(NamedTuple):
    """The count, mean and population standard deviation of a column's finite values."""

    rows: int = 0
    mean: float | None = None
    std: float | None = None

    @property
    def divisor(self) -> float | None:
        return 1.0 if self.std == 0 else self.std

    def apply_to(self, name: str, digits: int = 17) -> str:
        """Return SQL for the column's z-score, which is null if the scaler was fitted on no values."""
        if not self.rows:
            return "double(NULL)"
        return f"({name} - double('{self.mean:.{digits}g}')) / double('{self.divisor:.{digits}g}')"


def fit_scales(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, ScalerStats]:
    """Fit scaler statistics per column. Constant columns get an exact mean and zero std, avoiding summation error."""
    if not columns:
        return {}
    is_constant = "min(value) = max(value)"
    aggregates = [
        "count(value)",
        f"IF({is_constant}, min(value), avg(value))",
        f"IF({is_constant}, 0, stddev_pop(value))",
    ]
    moments_df = aggregate_each(
        df, {name: finite_or_null(name) for name in columns}, aggregates
    )
    scalers = {name: ScalerStats(*stats) for name, *stats in moments_df.collect()}
    return {name: scalers.get(name, ScalerStats()) for name in columns}


def standardize(df: DataFrame, scalers: Mapping[str, ScalerStats]) -> DataFrame:
    """Replace each column in ``scalers`` with its z-score."""
    return df.withColumns(
        {name: F.expr(scaler.apply_to(name)) for name, scaler in scalers.items()}
    )


def category_counts(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_INPUTS
) -> DataFrame:
    """Count rows per ``column_name`` and raw ``category``, and add the one-hot feature name."""
    return (
        df.select(*columns)
        .unpivot([], list(columns), "column_name", "category")
        .filter("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(F.expr("count(*) AS listing_count"))
        .withColumn("feature_name", F.concat_ws("_", "column_name", "category"))
    )


def fit_category_vocabulary(df: DataFrame) -> DataFrame:
    """Assign each training category a one-hot index, ``slot``: cities first, in code point order within each column.

    The vocabulary remains a DataFrame, so it scales to any cardinality.
    """
    indexed_df = with_position(category_counts(df), ["column_name", "category"], "slot")
    return indexed_df.selectExpr(
        "column_name", "category", "int(slot) AS slot", "feature_name", "listing_count"
    )


def with_one_hot_indices(df: DataFrame, vocab_df: DataFrame, id_col: str) -> DataFrame:
    """Add ``hot_slots``, the one-hot indices of each row's categories. Null and unseen categories are skipped."""
    encoded_df = df
    for name in CATEGORICAL_INPUTS:
        lookup_df = vocab_df.filter(f"column_name = '{name}'").selectExpr(
            f"category AS {name}", f"slot AS _{name}"
        )
        encoded_df = join_dimension(encoded_df, lookup_df, name, id_col)
    hot_slots = F.array_compact(F.array(*(f"_{name}" for name in CATEGORICAL_INPUTS)))
    return encoded_df.select(*df.columns, hot_slots.alias("hot_slots"))


def with_feature_vector(
    df: DataFrame, scalers: Mapping[str, ScalerStats], vocab_df: DataFrame, id_col: str
) -> DataFrame:
    """Add ``features``: standardized values followed by one-hot indicators, or null if any numeric value is null."""
    encoded_df = standardize(with_one_hot_indices(df, vocab_df, id_col), scalers)
    vector = F.concat(F.array(*scalers), _one_hot_array(vocab_df.count()))
    return encoded_df.withColumn("features", F.when(all_not_null(scalers), vector))


def _one_hot_array(width: int) -> Column:
    """Concatenate runs of zeros with a one at each of ``hot_slots``, which is much cheaper than testing every index."""
    return F.expr(f"""aggregate(hot_slots, CAST(array() AS array<double>),
                      (done, slot) -> concat(done, array_repeat(0D, slot - size(done)), array(1D)),
                      done -> concat(done, array_repeat(0D, {width} - size(done))))""")
