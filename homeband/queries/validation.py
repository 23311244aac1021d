"""Validation of scoring requests and stored listings against the scoring rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeband.operators import requests, validation
from homeband.operators.revisions import deduplicate_by_id
from homeband.plans import prepare
from homeband.queries.sql_parts import render_each, union_each
from homeband.schema import CATEGORICAL_INPUTS, INPUT_COLUMNS, SOURCE_NAMES
from homeband.session import new_scratch_path
from homeband.sources.tables import load, repartition_if_small, table_path

_SOURCES = [SOURCE_NAMES[name] for name in INPUT_COLUMNS]
_TEXT_VALUE = "if({source}_type = 'VARCHAR', body ->> '$.{source}', NULL) AS {name}"
_NUMBER_VALUE = """
    CASE WHEN {source}_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(body ->> '$.{source}' AS DOUBLE)
         WHEN {source}_type = 'BOOLEAN' THEN ((body ->> '$.{source}') = 'true')::DOUBLE END AS {name}"""
_VALUES = ", ".join(
    (_TEXT_VALUE if name in CATEGORICAL_INPUTS else _NUMBER_VALUE).format(
        name=name, source=SOURCE_NAMES[name]
    )
    for name in INPUT_COLUMNS
)
_ABSENT = render_each("if({name}_type IS NULL, '''{name}''', NULL)", _SOURCES)

CHECKED_REQUESTS_CTE = f"""
bodies AS (
    SELECT DISTINCT ON (request_id) *,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*\\{{') THEN payload END AS body
    FROM score_requests
), inputs AS (
    SELECT *, {_VALUES}, concat_ws(', ', {_ABSENT}) AS absent_keys
    FROM (SELECT *, {render_each("json_type(body, '$.{name}') AS {name}_type", _SOURCES)} FROM bodies)
), checked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY request_id) - 1 AS property_index,
        CASE WHEN absent_keys <> '' THEN 'Missing required features: [' || absent_keys || ']'
             WHEN (abs(latitude) <= 90) IS NOT TRUE THEN 'Invalid latitude: must be between -90 and 90'
             WHEN (abs(longitude) <= 180) IS NOT TRUE THEN 'Invalid longitude: must be between -180 and 180'
             WHEN yearBuilt_type <> 'UBIGINT' OR year_built NOT BETWEEN 1800 AND 2024
             THEN 'Invalid yearBuilt: must be between 1800 and 2024'
             WHEN (num_of_bedrooms >= 0) IS NOT TRUE THEN 'Invalid numOfBedrooms: must be non-negative'
             WHEN (num_of_bathrooms >= 0) IS NOT TRUE THEN 'Invalid numOfBathrooms: must be non-negative'
             WHEN (lot_size_sq_ft >= 0) IS NOT TRUE THEN 'Invalid lotSizeSqFt: must be non-negative'
             WHEN (avg_school_rating BETWEEN 0 AND 10) IS NOT TRUE
             THEN 'Invalid avgSchoolRating: must be between 0 and 10'
        END AS error
    FROM inputs
)"""


def _load_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(load(spark, sf_dir, "score_requests"))


def parse_request_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw request payloads into the 13 typed input columns."""
    parsed = requests.parse_payloads(_load_requests(spark, sf_dir))
    return deduplicate_by_id(
        parsed.select("request_id", "parsed", *INPUT_COLUMNS), "request_id"
    )


PARSE_REQUEST_INPUTS_SQL = f"""
WITH {CHECKED_REQUESTS_CTE} SELECT request_id, body IS NOT NULL AS parsed, {", ".join(INPUT_COLUMNS)} FROM inputs"""


def validate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request with its index within the batch and its first validation error."""
    return requests.validate_requests(_load_requests(spark, sf_dir))


VALIDATE_REQUESTS_SQL = f"""
WITH {CHECKED_REQUESTS_CTE}
SELECT request_id, batch_id, property_index, error IS NULL AS valid, error FROM checked"""


def missing_request_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing, null and wrongly typed values for each required feature, and the batches affected."""
    return requests.count_feature_faults(_load_requests(spark, sf_dir))


MISSING_REQUEST_FEATURES_SQL = f"WITH {CHECKED_REQUESTS_CTE}" + " UNION ALL ".join(f"""
SELECT '{source}' AS feature, count(*) FILTER ({source}_type IS NULL) AS absent,
       count(*) FILTER ({source}_type = 'NULL') AS null_valued,
       count(*) FILTER ({source}_type <> 'NULL') AS wrong_type, count(DISTINCT batch_id) AS batches
FROM inputs WHERE {name} IS NULL""" for name, source in zip(INPUT_COLUMNS, _SOURCES))


def batch_outcome_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each request batch with its accepted and rejected counts and its most frequent error."""
    return requests.summarize_batches(_load_requests(spark, sf_dir))


BATCH_OUTCOME_SUMMARY_SQL = f"""
WITH {CHECKED_REQUESTS_CTE}
SELECT batch_id, count(*) AS requests, count(*) - count(error) AS accepted, count(error) AS rejected,
       min(property_index) FILTER (error IS NOT NULL) AS first_rejected_index,
       first(error ORDER BY times DESC, error) AS top_error
FROM (SELECT *, count(error) OVER (PARTITION BY batch_id, error) AS times FROM checked) GROUP BY batch_id"""


def validate_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write valid and rejected listings separately and return each listing's validation result."""
    outputs = prepare.validate_listings(
        spark, table_path(sf_dir, "listings"), new_scratch_path(spark, "validate")
    )
    all_listings = outputs["valid_listings"].unionByName(
        outputs["rejected_listings"], allowMissingColumns=True
    )
    return all_listings.select("uid", F.col("error").isNull().alias("valid"), "error")


_BROKEN_RULES_CTE = """
broken AS (
    SELECT *, [(isfinite(latitude) AND latitude BETWEEN -90 AND 90) IS NOT TRUE,
               (isfinite(longitude) AND longitude BETWEEN -180 AND 180) IS NOT TRUE,
               (year_built BETWEEN 1800 AND 2024) IS NOT TRUE, (num_of_bedrooms < 0) IS TRUE,
               (num_of_bathrooms < 0) IS TRUE, (lot_size_sq_ft < 0) IS TRUE,
               (isfinite(avg_school_rating) AND avg_school_rating BETWEEN 0 AND 10) IS NOT TRUE] AS rules,
           list_position(rules, true) AS first_rule
    FROM listings
)"""

VALIDATE_LISTINGS_SQL = f"""
WITH {_BROKEN_RULES_CTE}
SELECT uid, first_rule IS NULL AS valid,
       ['Invalid latitude: must be between -90 and 90', 'Invalid longitude: must be between -180 and 180',
        'Invalid yearBuilt: must be between 1800 and 2024', 'Invalid numOfBedrooms: must be non-negative',
        'Invalid numOfBathrooms: must be non-negative', 'Invalid lotSizeSqFt: must be non-negative',
        'Invalid avgSchoolRating: must be between 0 and 10'][first_rule] AS error
FROM broken"""


def rule_violation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the violations of each rule, including those masked by an earlier error."""
    return validation.count_rule_violations(load(spark, sf_dir, "listings"))


_RULED_COLUMNS = "latitude longitude year_built num_of_bedrooms num_of_bathrooms lot_size_sq_ft avg_school_rating"
_VIOLATIONS = """
SELECT {no} AS rule_no, '{name}' AS column_name, count(*) AS violations,
       count(*) FILTER ({name} IS NULL OR isnan({name})) AS for_missing,
       count(*) FILTER (first_rule = {no}) AS first_failures
FROM broken WHERE rules[{no}]"""

RULE_VIOLATION_COUNTS_SQL = (
    f"WITH {_BROKEN_RULES_CTE} {union_each(_VIOLATIONS, _RULED_COLUMNS.split())}"
)
