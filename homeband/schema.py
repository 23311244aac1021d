"""Definitions of the price bands, listing columns, model features and table schemas."""

from typing import NamedTuple

from pyspark.sql import DataFrame

SEED = 42

# The five price bands in ascending order. Labels must match exactly to be valid.
BANDS = ("0-250000", "250000-350000", "350000-450000", "450000-650000", "650000+")


class Field(NamedTuple):
    """A listing column. ``source`` is its name in CSV headers, JSON payloads and error messages."""

    name: str
    source: str
    type: str


LISTING_FIELDS = (
    Field("uid", "uid", "bigint"),
    Field("city", "city", "string"),
    Field("description", "description", "string"),
    Field("home_type", "homeType", "string"),
    Field("latitude", "latitude", "double"),
    Field("longitude", "longitude", "double"),
    Field("garage_spaces", "garageSpaces", "int"),
    Field("has_spa", "hasSpa", "boolean"),
    Field("year_built", "yearBuilt", "int"),
    Field("num_of_patio_and_porch_features", "numOfPatioAndPorchFeatures", "int"),
    Field("lot_size_sq_ft", "lotSizeSqFt", "double"),
    Field("avg_school_rating", "avgSchoolRating", "double"),
    Field("median_students_per_teacher", "MedianStudentsPerTeacher", "int"),
    Field("num_of_bathrooms", "numOfBathrooms", "double"),
    Field("num_of_bedrooms", "numOfBedrooms", "int"),
    Field("price_range", "priceRange", "string"),
)
LISTING_COLUMNS = tuple(field.name for field in LISTING_FIELDS)
LISTING_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in LISTING_FIELDS)
SOURCE_NAMES = {field.name: field.source for field in LISTING_FIELDS}

INPUT_COLUMNS = tuple(
    name
    for name in LISTING_COLUMNS
    if name not in ("uid", "description", "price_range")
)
REQUIRED_FEATURES = tuple(SOURCE_NAMES[name] for name in INPUT_COLUMNS)
LABELLED_INPUTS = ("uid", *INPUT_COLUMNS, "price_range")
CATEGORICAL_INPUTS = ("city", "home_type")
NUMBER_OR_FLAG_INPUTS = tuple(
    name for name in INPUT_COLUMNS if name not in CATEGORICAL_INPUTS
)
NUMERIC_INPUTS = tuple(name for name in NUMBER_OR_FLAG_INPUTS if name != "has_spa")
DERIVED_FEATURES = ("property_age", "total_rooms", "bath_bed_ratio", "lot_per_room")
NUMERIC_FEATURES = NUMBER_OR_FLAG_INPUTS + DERIVED_FEATURES
FEATURES = CATEGORICAL_INPUTS + NUMERIC_FEATURES

TEXT_FEATURES = (
    "description_length",
    "sentiment",
    "luxury_keyword_count",
    "condition_keyword_count",
    "amenity_keyword_count",
    "unique_word_count",
    "exclamation_count",
)

TABLE_SCHEMAS = {
    "listings": LISTING_SCHEMA,
    "listing_feed": f"feed_id bigint, sent_at timestamp_ntz, {LISTING_SCHEMA}",
    "listing_csv": "record_id bigint, file_name string, csv_text string",
    "score_requests": "request_id bigint, batch_id bigint, sent_at timestamp_ntz, payload string",
    "prediction_log": (
        "log_id bigint, model_version string, uid bigint, scored_at timestamp_ntz, "
        "error_message string, predicted string, probabilities array<double>"
    ),
    "enrichment_replies": "call_id bigint, uid bigint, called_at timestamp_ntz, reply string",
    "stop_words": "word string",
    "lemma_forms": "word string, lemma string",
    "polarity_words": "word string, polarity double, intensity double",
}

MISSING_FEATURES = "Missing required features: "


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(listings: DataFrame, required_columns: tuple[str, ...]) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, listing them by source name."""
    missing = [
        SOURCE_NAMES[name] for name in required_columns if name not in listings.columns
    ]
    if missing:
        raise MissingColumnsError(f"{MISSING_FEATURES}{missing}")
