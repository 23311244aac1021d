"""Missing-value imputation and feature derivation for raw listings, shared by training and scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.functions.bands import is_valid_band
from homeband.functions.numbers import finite_or_null, all_not_null, null_count
from homeband.operators.order_statistics import OrderStatistics
from homeband.operators.reshape import unpivot_values
from homeband.schema import (
    CATEGORICAL_INPUTS,
    DERIVED_FEATURES,
    FEATURES,
    INPUT_COLUMNS,
    NUMERIC_INPUTS,
)
from homeband.session import run_concurrently, create_local_dataframe, staged

# Property age uses a fixed reference year so a saved model gets the same feature value regardless of run date.
VALUATION_YEAR = 2024

FillValues = Mapping[str, float | int | str | None]


def model_value(name: str) -> Column:
    """Normalize a listing column for the model: numbers to finite doubles or null, the spa flag to 0 or 1."""
    if name in NUMERIC_INPUTS:
        return finite_or_null(name)
    return F.expr("int(has_spa)") if name == "has_spa" else F.col(name)


def with_model_values(df: DataFrame) -> DataFrame:
    """Apply ``model_value`` to the input columns without imputing missing values."""
    return df.withColumns(
        {name: model_value(name) for name in _existing_columns(df, INPUT_COLUMNS)}
    )


def with_missing_count(df: DataFrame) -> DataFrame:
    """Normalize the inputs and add ``gap_count``, the number of missing inputs per listing."""
    return with_model_values(df).withColumn("gap_count", null_count(INPUT_COLUMNS))


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column's finite values, omitting columns that have none."""
    if not columns:
        return {}
    stats = OrderStatistics(df, {name: finite_or_null(name) for name in columns})
    median_ranks = {
        name: [(name, (size + 1) // 2), (name, size // 2 + 1)]
        for name, size in stats.sizes.items()
        if size
    }
    values = stats.at(rank for pair in median_ranks.values() for rank in pair)
    return {
        name: values[lower] / 2 + values[upper] / 2
        for name, (lower, upper) in median_ranks.items()
    }


def exact_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | int]:
    """Return each column's mode, breaking ties by smallest value and omitting all-null columns."""
    if not columns:
        return {}
    values_df = unpivot_values(
        df, {name: model_value(name).cast("string") for name in columns}
    )
    counts_df = values_df.filter("value IS NOT NULL").groupBy("name", "value").count()
    modes_df = counts_df.groupBy("name").agg(
        F.expr("min_by(value, struct(-count, value))")
    )
    return {
        name: mode if name in CATEGORICAL_INPUTS else int(mode)
        for name, mode in modes_df.collect()
    }


def compute_fill_values(
    df: DataFrame, columns: Sequence[str] = INPUT_COLUMNS
) -> FillValues:
    """Compute the median of each numeric input and the mode of the others. Absent columns are skipped."""
    existing_cols = _existing_columns(df, columns)
    medians, modes = run_concurrently(
        df.sparkSession,
        [
            lambda: exact_medians(
                df, [name for name in existing_cols if name in NUMERIC_INPUTS]
            ),
            lambda: exact_modes(
                df, [name for name in existing_cols if name not in NUMERIC_INPUTS]
            ),
        ],
    )
    return {name: medians.get(name, modes.get(name)) for name in existing_cols}


def impute_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace null, NaN and infinite inputs with their fill values."""
    return df.withColumns(
        {
            name: F.coalesce(model_value(name), F.lit(fill_values[name]))
            for name in _existing_columns(df, fill_values)
        }
    )


def with_derived_features(df: DataFrame) -> DataFrame:
    """Add the age, room and lot features to normalized inputs. A null operand or a zero divisor yields null."""
    return df.withColumns(
        {
            "property_age": F.expr(f"{VALUATION_YEAR} - year_built"),
            "total_rooms": F.expr("num_of_bathrooms + num_of_bedrooms"),
            "bath_bed_ratio": F.expr(
                "try_divide(num_of_bathrooms, num_of_bedrooms + 1)"
            ),
            "lot_per_room": F.expr(
                "try_divide(lot_size_sq_ft, num_of_bathrooms + num_of_bedrooms + 1)"
            ),
        }
    )


def is_trainable() -> Column:
    """Check whether a prepared listing has a valid price band and no null features."""
    return all_not_null(["price_range", *FEATURES]) & is_valid_band("price_range")


def prepare(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Return every listing with its features, label and ``trainable`` flag."""
    features_df = with_derived_features(impute_missing(df, fill_values))
    return features_df.select(
        "uid", *FEATURES, "price_range", is_trainable().alias("trainable")
    )


def trainable_rows(df: DataFrame, fill_values: FillValues | None = None) -> DataFrame:
    """Return the trainable listings with their features. Fill values are computed from ``df`` by default."""
    imputed_df = impute_missing(
        df, compute_fill_values(df) if fill_values is None else fill_values
    )
    return with_derived_features(imputed_df).filter(is_trainable())


def stage_training_rows(
    df: DataFrame, fill_values: FillValues | None = None
) -> DataFrame:
    """Materialize the IDs, features and labels of ``trainable_rows``, since fitting scans them many times."""
    return staged(
        trainable_rows(df, fill_values).select("uid", *FEATURES, "price_range")
    )


def count_missing(df: DataFrame) -> dict[str, int]:
    """Count nulls per column. NaN and infinity also count as missing in numeric inputs."""
    count_exprs = (f"count_if(`{name}` IS NULL) AS `{name}`" for name in df.columns)
    return with_model_values(df).selectExpr(*count_exprs).first().asDict()


def describe_fill_values(df: DataFrame) -> DataFrame:
    """Return the imputation method, fill value and missing count for each input column in ``df``."""
    inputs_df = df.select(_existing_columns(df, INPUT_COLUMNS))
    fill_values, missing_counts = run_concurrently(
        inputs_df.sparkSession,
        [lambda: compute_fill_values(inputs_df), lambda: count_missing(inputs_df)],
    )

    def build_row(name: str, value: float | str | None) -> tuple:
        number, text = (None, value) if name in CATEGORICAL_INPUTS else (value, None)
        return (
            name,
            "median" if name in NUMERIC_INPUTS else "mode",
            number,
            text,
            missing_counts[name],
        )

    schema = "column_name string, method string, number_value double, text_value string, missing bigint"
    return create_local_dataframe(
        inputs_df.sparkSession,
        [build_row(*entry) for entry in fill_values.items()],
        schema,
    )


def compare_missing_counts(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Return missing-value counts before and after cleaning for each column, plus a ``total`` row."""
    features_df = with_derived_features(impute_missing(df, fill_values)).select(
        *FEATURES
    )
    before, after = run_concurrently(
        df.sparkSession, [lambda: count_missing(df), lambda: count_missing(features_df)]
    )
    before |= dict.fromkeys(DERIVED_FEATURES, 0)
    after = before | after
    rows = [
        *zip(before, before.values(), after.values()),
        ("total", sum(before.values()), sum(after.values())),
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "column_name string, missing_before bigint, missing_after bigint",
    )


def _existing_columns(df: DataFrame, names: Sequence[str] | FillValues) -> list[str]:
    columns = df.columns
    return [name for name in names if name in columns]
