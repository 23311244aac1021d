"""Cleaning, scaling and encoding queries, fitted on the listings and applied to the listings or the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeband.operators import cleaning, drift, encoding
from homeband.operators.correlation import price_correlations
from homeband.operators.revisions import deduplicate_revisions
from homeband.plans import prepare
from homeband.queries.sql_parts import (
    BAND_CODE,
    correlations_sql,
    render_each,
    union_each,
)
from homeband.schema import (
    CATEGORICAL_INPUTS,
    DERIVED_FEATURES,
    FEATURES,
    INPUT_COLUMNS,
    LISTING_COLUMNS,
    NUMERIC_FEATURES,
    NUMERIC_INPUTS,
)
from homeband.session import run_concurrently, new_scratch_path, create_local_dataframe
from homeband.sources.listings import read_listings
from homeband.sources.tables import load, table_path

_MODEL_VALUES = f"""* REPLACE (
    has_spa::INT AS has_spa, {render_each("if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS {name}", NUMERIC_INPUTS)}
)"""
_MODE = "(SELECT {name} FROM known WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS {name}"
_FILLED = f"* REPLACE ({render_each('coalesce({name}, (SELECT fills.{name} FROM fills)) AS {name}', INPUT_COLUMNS)})"
_DERIVED = """
    2024 - year_built AS property_age,
    num_of_bathrooms + num_of_bedrooms AS total_rooms,
    num_of_bathrooms / nullif(num_of_bedrooms + 1, 0) AS bath_bed_ratio,
    lot_size_sq_ft / nullif(num_of_bathrooms + num_of_bedrooms + 1, 0) AS lot_per_room"""
_SCALE = """
SELECT '{name}' AS feature, {no} - 1 AS slot, count(*) AS row_count,
       if(min({name}) = max({name}), min({name}), avg({name})) AS mean,
       if(min({name}) = max({name}), 0, stddev_pop({name})) AS std, if(std = 0, 1, std) AS divisor
FROM trainable"""
_CATEGORY = "SELECT '{name}' AS column_name, {name} AS category, count(*) AS listing_count FROM trainable GROUP BY 2"

_FEED_CTE = f"feed AS (SELECT DISTINCT ON (feed_id) {_MODEL_VALUES} FROM listing_feed)"
_TRAINING_CTE = f"""
known AS (SELECT {_MODEL_VALUES} FROM listings),
fills AS MATERIALIZED (
    SELECT {render_each("median({name}) AS {name}", NUMERIC_INPUTS)}, {render_each(_MODE, [*CATEGORICAL_INPUTS, "has_spa"])} FROM known
), prepared AS (
    SELECT *, {BAND_CODE} IS NOT NULL AND {render_each("{name} IS NOT NULL", FEATURES, " AND ")} AS trainable
    FROM (SELECT *, {_DERIVED} FROM (SELECT {_FILLED} FROM known))
), trainable AS MATERIALIZED (SELECT * FROM prepared WHERE trainable),
scales AS MATERIALIZED ({union_each(_SCALE, NUMERIC_FEATURES)}),
vocabulary AS MATERIALIZED (
    SELECT column_name, category, row_number() OVER (ORDER BY column_name, category)::INT - 1 AS slot,
           column_name || '_' || category AS feature_name, listing_count
    FROM ({union_each(_CATEGORY, CATEGORICAL_INPUTS)})
)"""
_STANDARDIZED = (
    "({name} - (SELECT mean FROM scales WHERE feature = '{name}'))"
    " / (SELECT divisor FROM scales WHERE feature = '{name}')"
)
_SLOTS = render_each(
    "(SELECT slot FROM vocabulary WHERE column_name = '{name}' AND category = {name})",
    CATEGORICAL_INPUTS,
)


def _load_deduplicated_feed(
    spark: SparkSession, sf_dir: str, *columns: str
) -> DataFrame:
    return deduplicate_revisions(load(spark, sf_dir, "listing_feed"), *columns)


def _load_trainable_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.trainable_rows(load(spark, sf_dir, "listings"))


def prepare_training_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the training table: all listings with imputed values and derived features."""
    listings_path = table_path(sf_dir, "listings")
    output = new_scratch_path(spark, "prepare")
    return prepare.prepare_training_table(spark, listings_path, output)[
        "training_table"
    ]


PREPARE_TRAINING_TABLE_SQL = f"""
WITH {_TRAINING_CTE} SELECT uid, {", ".join(FEATURES)}, price_range, trainable FROM prepared"""


def fill_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact medians and modes used to impute missing inputs."""
    return cleaning.describe_fill_values(
        read_listings(spark, table_path(sf_dir, "listings"))
    )


FILL_VALUES_SQL = f"WITH {_TRAINING_CTE}" + " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, '{"median" if name in NUMERIC_INPUTS else "mode"}' AS method,
       {"NULL" if name in CATEGORICAL_INPUTS else name}::DOUBLE AS number_value,
       {name if name in CATEGORICAL_INPUTS else "NULL"}::VARCHAR AS text_value,
       (SELECT count(*) - count({name}) FROM known) AS missing
FROM fills""" for name in INPUT_COLUMNS)


def missing_after_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values per column before and after imputation."""
    listings = load(spark, sf_dir, "listings")
    return cleaning.compare_missing_counts(
        listings, cleaning.compute_fill_values(listings)
    )


_GAPS = "SELECT '{name}' AS column_name, %s AS missing_before, count(*) - count({name}) AS missing_after FROM prepared"

MISSING_AFTER_CLEANING_SQL = f"""
WITH {_TRAINING_CTE}, gaps AS (
    {union_each(_GAPS % "(SELECT count(*) - count({name}) FROM known)", LISTING_COLUMNS)}
    UNION ALL {union_each(_GAPS % "0", DERIVED_FEATURES)}
)
SELECT * FROM gaps UNION ALL SELECT 'total', sum(missing_before)::BIGINT, sum(missing_after)::BIGINT FROM gaps"""


def impute_listing_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing feed values using statistics from the training table, never from the feed itself."""
    imputation_values = cleaning.compute_fill_values(load(spark, sf_dir, "listings"))
    return cleaning.impute_missing(
        cleaning.with_missing_count(
            _load_deduplicated_feed(spark, sf_dir, "uid", *INPUT_COLUMNS)
        ),
        imputation_values,
    )


IMPUTE_LISTING_FEED_SQL = f"""
WITH {_TRAINING_CTE}, {_FEED_CTE}
SELECT {_FILLED} FROM (
    SELECT feed_id, uid, {", ".join(INPUT_COLUMNS)}, {render_each("({name} IS NULL)::INT", INPUT_COLUMNS, " + ")} AS gap_count FROM feed
)"""


def engineered_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive age, room and lot features from raw feed values, using the same logic as scoring."""
    features = cleaning.with_derived_features(
        cleaning.with_model_values(load(spark, sf_dir, "listing_feed"))
    )
    return deduplicate_revisions(features, "uid", "has_spa", *DERIVED_FEATURES)


ENGINEERED_FEATURES_SQL = (
    f"WITH {_FEED_CTE} SELECT feed_id, uid, has_spa, {_DERIVED} FROM feed"
)


def scaler_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and standard deviation used to standardize each numeric feature."""
    scales = encoding.fit_scales(_load_trainable_rows(spark, sf_dir))
    return create_local_dataframe(
        spark,
        [
            (name, index, *scale, scale.divisor)
            for index, (name, scale) in enumerate(scales.items())
        ],
        "feature string, slot int, row_count bigint, mean double, std double, divisor double",
    )


SCALER_STATISTICS_SQL = f"WITH {_TRAINING_CTE} SELECT * FROM scales"


def standardize_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize the numeric features of trainable listings."""
    training_df = _load_trainable_rows(spark, sf_dir)
    return encoding.standardize(training_df, encoding.fit_scales(training_df)).select(
        "uid", *NUMERIC_FEATURES, "price_range"
    )


STANDARDIZE_FEATURES_SQL = f"""
WITH {_TRAINING_CTE}
SELECT uid, {render_each(_STANDARDIZED + " AS {name}", NUMERIC_FEATURES)}, price_range FROM trainable"""


def numeric_price_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each numeric feature's correlation with price as a baseline for the text features."""
    return price_correlations(
        _load_trainable_rows(spark, sf_dir), NUMERIC_FEATURES
    ).dropna(subset="correlation")


NUMERIC_PRICE_CORRELATION_SQL = f"""
WITH {_TRAINING_CTE}
SELECT * FROM ({correlations_sql("trainable", NUMERIC_FEATURES)}) WHERE correlation IS NOT NULL"""


def category_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the one-hot vocabulary for city and home type, with indices and feature names."""
    return encoding.fit_category_vocabulary(_load_trainable_rows(spark, sf_dir))


CATEGORY_VOCABULARY_SQL = f"WITH {_TRAINING_CTE} SELECT * FROM vocabulary"


def one_hot_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the one-hot indices of each incoming listing's city and home type, ignoring unseen categories."""
    vocabulary = category_vocabulary(spark, sf_dir)
    encoded = encoding.with_one_hot_indices(
        _load_deduplicated_feed(spark, sf_dir, *CATEGORICAL_INPUTS),
        vocabulary,
        "feed_id",
    )
    return encoded.select(
        "feed_id", F.lit(vocabulary.count()).alias("width"), "hot_slots"
    )


ONE_HOT_ENCODE_SQL = f"""
WITH {_TRAINING_CTE}, {_FEED_CTE}
SELECT feed_id, (SELECT count(*)::INT FROM vocabulary) AS width,
       list_filter(slots, lambda slot: slot IS NOT NULL) AS hot_slots
FROM (SELECT feed_id, [{_SLOTS}] AS slots FROM feed)"""


def feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build feature vectors for incoming listings, with all preprocessing fitted on the training table."""
    listings = load(spark, sf_dir, "listings")
    imputation_values = cleaning.compute_fill_values(listings)
    training_df = cleaning.trainable_rows(listings, imputation_values)
    scales, vocabulary = run_concurrently(
        spark,
        [
            lambda: encoding.fit_scales(training_df),
            lambda: encoding.fit_category_vocabulary(training_df),
        ],
    )
    feed_features = cleaning.with_derived_features(
        cleaning.impute_missing(
            _load_deduplicated_feed(spark, sf_dir, "uid", *INPUT_COLUMNS),
            imputation_values,
        )
    )
    vectors = encoding.with_feature_vector(feed_features, scales, vocabulary, "feed_id")
    return vectors.select("feed_id", "uid", "features")


FEATURE_VECTORS_SQL = f"""
WITH {_TRAINING_CTE}, {_FEED_CTE}, parts AS (
    SELECT feed_id, uid, [{render_each(_STANDARDIZED, NUMERIC_FEATURES)}] AS numbers, [{_SLOTS}] AS slots,
           (SELECT count(*) FROM vocabulary) AS width
    FROM (SELECT *, {_DERIVED} FROM (SELECT {_FILLED} FROM feed))
)
SELECT feed_id, uid,
       CASE WHEN list_count(numbers) = len(numbers)
            THEN numbers || list_transform(range(width), lambda slot: list_contains(slots, slot)::DOUBLE)
       END AS features
FROM parts"""


def unseen_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unseen cities and home types in the feed, which the fitted encoder would silently ignore."""
    return drift.unseen_categories(
        load(spark, sf_dir, "listing_feed"), _load_trainable_rows(spark, sf_dir)
    )


_INCOMING = "SELECT '{name}' AS column_name, {name} AS category, uid, sent_at FROM feed WHERE {name} IS NOT NULL"

UNSEEN_CATEGORIES_SQL = f"""
WITH {_TRAINING_CTE}, {_FEED_CTE}
SELECT column_name, category, count(*) AS feed_rows, count(DISTINCT uid) AS listing_count,
       min(sent_at) AS first_sent_at
FROM ({union_each(_INCOMING, CATEGORICAL_INPUTS)}) ANTI JOIN vocabulary USING (column_name, category) GROUP BY ALL"""


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure weekly drift of numeric feed inputs from the training table, to indicate when to retrain."""
    return drift.weekly_drift(
        load(spark, sf_dir, "listing_feed"), load(spark, sf_dir, "listings")
    )


_DRIFT = """
SELECT date_trunc('week', sent_at)::DATE AS week_start, '{name}' AS feature, count(*) AS feed_rows,
       count(*) - count({name}) AS missing, avg({name}) AS feed_mean,
       (avg({name}) - (SELECT avg({name}) FROM known))
           / (SELECT stddev_pop({name}) FROM known HAVING min({name}) < max({name})) AS shift
FROM feed GROUP BY 1"""

FEATURE_DRIFT_SQL = (
    f"WITH {_TRAINING_CTE}, {_FEED_CTE} {union_each(_DRIFT, NUMERIC_INPUTS)}"
)
