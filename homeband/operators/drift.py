"""Data drift between incoming listings and a model's training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeband.operators.cleaning import model_value
from homeband.operators.encoding import category_counts, fit_scales
from homeband.operators.reshape import aggregate_each
from homeband.operators.revisions import deduplicate_revisions
from homeband.schema import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from homeband.session import create_local_dataframe


def unseen_categories(feed_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return feed categories absent from the training data, with their counts and earliest ``sent_at``."""
    feed_categories_df = (
        deduplicate_revisions(feed_df, "uid", "sent_at", *CATEGORICAL_INPUTS)
        .unpivot(
            ["uid", "sent_at"], list(CATEGORICAL_INPUTS), "column_name", "category"
        )
        .filter("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(
            F.expr("count(*) AS feed_rows"),
            F.expr("count(DISTINCT uid) AS listing_count"),
            F.expr("min(sent_at) AS first_sent_at"),
        )
    )
    return feed_categories_df.join(
        category_counts(train_df), ["column_name", "category"], "anti"
    )


def weekly_drift(feed_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Compute each numeric input's weekly feed mean and its ``shift``, a z-score relative to ``listings_df``."""
    baseline_df = create_local_dataframe(
        feed_df.sparkSession,
        [
            (name, stats.mean, stats.std)
            for name, stats in fit_scales(listings_df, NUMERIC_INPUTS).items()
        ],
        "name string, mean double, std double",
    )
    with_week_df = feed_df.withColumn(
        "week_start", F.trunc(F.to_date("sent_at"), "week")
    )
    deduped_df = deduplicate_revisions(with_week_df, "week_start", *NUMERIC_INPUTS)
    aggregates = [
        "count(*) AS feed_rows",
        "count_if(value IS NULL) AS missing",
        "avg(value) AS feed_mean",
    ]
    weekly_df = aggregate_each(
        deduped_df,
        {name: model_value(name) for name in NUMERIC_INPUTS},
        aggregates,
        ["week_start"],
    )
    return weekly_df.join(F.broadcast(baseline_df), "name").selectExpr(
        "week_start",
        "name AS feature",
        "feed_rows",
        "missing",
        "feed_mean",
        "try_divide(feed_mean - mean, std) AS shift",
    )
