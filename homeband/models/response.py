"""Partial dependence: how the predicted band changes with one input while the others are held fixed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeband.functions.numbers import all_not_null
from homeband.models.price_model import PriceModel
from homeband.models.totals import probability_totals
from homeband.operators.cleaning import with_derived_features
from homeband.operators.order_statistics import OrderStatistics
from homeband.schema import BANDS, DERIVED_FEATURES, INPUT_COLUMNS, NUMERIC_INPUTS
from homeband.session import create_local_dataframe
from homeband.sources.tables import repartition_if_small

PERCENTILES = (5, 25, 50, 75, 95)


def response_curves(
    model: PriceModel,
    df: DataFrame,
    inputs: Sequence[str] = NUMERIC_INPUTS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute the mean prediction over trainable rows with each numeric input set to each of its percentiles in turn.

    Percentiles are exact (nearest rank). Derived features are recomputed from the perturbed input, and rows where this
    divides by zero are excluded from ``scored``. ``expected_code`` weights the band codes by ``mean_probabilities``;
    both are null if no row is scored. Empty input has no percentiles, so the result is empty.
    """
    if not all(0 < percentile <= 100 for percentile in percentiles):
        raise ValueError(f"Percentiles must lie between 1 and 100: {list(percentiles)}")
    grid_points = _percentile_values(df, inputs, percentiles)
    perturbations = list(dict.fromkeys((name, value) for name, _, value in grid_points))
    grid_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, percentile, value, perturbations.index((name, value)))
            for name, percentile, value in grid_points
        ],
        "feature string, percentile int, input_value double, change int",
    )

    means = [F.col("totals")[index] / F.col("scored") for index in range(len(BANDS))]
    responses = probability_totals(
        model, _perturb_rows(df, perturbations), "change"
    ).select(
        "change",
        "scored",
        F.array(*means).alias("mean_probabilities"),
        sum(code * mean for code, mean in enumerate(means, start=1)).alias(
            "expected_code"
        ),
    )
    return (
        grid_df.join(responses, "change", "left").drop("change").fillna({"scored": 0})
    )


def _percentile_values(
    df: DataFrame, inputs: Sequence[str], percentiles: Sequence[int]
) -> list[tuple]:
    order_stats = OrderStatistics(df, {name: F.col(name) for name in inputs})
    sizes = {name: size for name, size in order_stats.sizes.items() if size}
    ranks = [
        (name, pct, (pct * size + 99) // 100)
        for name, size in sizes.items()
        for pct in percentiles
    ]
    values = order_stats.at((name, rank) for name, _, rank in ranks)
    return [(name, percentile, values[name, rank]) for name, percentile, rank in ranks]


def _perturb_rows(
    df: DataFrame, perturbations: Sequence[tuple[str, float]]
) -> DataFrame:
    """Explode each row into one copy per perturbation, indexed by ``change``.

    The copies are generated and aggregated in the same task, so they are never materialized.
    """
    indices = F.lit(list(range(len(perturbations)))).cast("array<int>")
    exploded_df = repartition_if_small(df.select("uid", *INPUT_COLUMNS)).withColumn(
        "change", F.explode(indices)
    )
    perturbed_cols = {}
    # An array lookup keeps the generated code small enough for the JVM to compile; a branch per perturbation does not.
    for name in dict(perturbations):
        lookup = F.lit(
            [value if feature == name else None for feature, value in perturbations]
        )
        perturbed_cols[name] = F.coalesce(F.get(lookup, "change"), name)
    return with_derived_features(exploded_df.withColumns(perturbed_cols)).filter(
        all_not_null(DERIVED_FEATURES)
    )
