"""Parse and validate the JSON payloads of scoring requests, and summarize validation errors.

Rows with the same ``request_id`` are redelivered duplicates. They are dropped after parsing, so that
payloads are not shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.functions.json_values import (
    is_json_integer,
    is_json_null,
    json_number,
    json_text,
    parse_strict_object,
)
from homeband.functions.rules import RULES, Rule, first_error
from homeband.operators.ranking import with_position_in_group
from homeband.operators.reshape import unpivot_values
from homeband.operators.revisions import deduplicate_by_id
from homeband.schema import (
    CATEGORICAL_INPUTS,
    INPUT_COLUMNS,
    MISSING_FEATURES,
    REQUIRED_FEATURES,
    SOURCE_NAMES,
)
from homeband.session import create_local_dataframe, staged

_FAULT_TYPES = ("absent", "null_valued", "wrong_type")


def parse_payloads(requests: DataFrame) -> DataFrame:
    """Replace ``payload`` with a ``parsed`` flag and the 13 typed inputs.

    Categorical inputs accept JSON strings; the others accept numbers, and booleans as 1 and 0. Any other
    value yields null in that column only.
    """
    return _with_parsed_inputs(requests).select(
        *_metadata_columns(requests),
        F.expr("_body IS NOT NULL AS parsed"),
        *INPUT_COLUMNS,
    )


def parse_and_validate_requests(requests: DataFrame) -> DataFrame:
    """Replace ``payload`` with the typed inputs and ``error``: missing keys, or else the first rule violation."""
    missing_keys = F.array(
        *(
            F.expr(f"IF(_body.{key} IS NULL, '{key}', NULL)")
            for key in REQUIRED_FEATURES
        )
    )
    # array_compact stops Spark from fusing validation and type conversion into generated code too large for the JVM to compile.
    joined_keys = F.array_join(F.array_compact(missing_keys), "', '")
    missing_keys_error = F.when(
        joined_keys != "",
        F.concat(F.lit(f"{MISSING_FEATURES}['"), joined_keys, F.lit("']")),
    )
    error = F.coalesce(missing_keys_error, first_error(_violates_rule))
    return _with_parsed_inputs(requests).select(
        *_metadata_columns(requests), *INPUT_COLUMNS, error.alias("error")
    )


def with_property_index(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``property_index``, the 0-based position in the batch. Expects one response per distinct request."""
    request_keys = deduplicate_by_id(
        requests.select("request_id", "batch_id"), "request_id"
    )
    return with_position_in_group(
        responses, "batch_id", "request_id", "property_index", request_keys
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each distinct request with its position in its batch and its first validation error."""
    validated = staged(
        deduplicate_by_id(
            parse_and_validate_requests(requests).select(
                "request_id", "batch_id", "error"
            ),
            "request_id",
        )
    )
    return with_position_in_group(
        validated, "batch_id", "request_id", "property_index"
    ).selectExpr(
        "request_id", "batch_id", "property_index", "error IS NULL AS valid", "error"
    )


def outcome() -> Column:
    """Categorize a request's ``error`` as 'valid', 'missing_features' or the name of the invalid input."""
    rule_cases = " ".join(
        f"WHEN error = '{rule.message}' THEN '{rule.source}'" for rule in RULES
    )
    return F.expr(
        f"CASE WHEN error IS NULL THEN 'valid' {rule_cases} ELSE 'missing_features' END"
    )


def summarize_batches(requests: DataFrame) -> DataFrame:
    """Summarize each batch: accepted and rejected counts, first rejected index and most frequent error."""
    return (
        validate_requests(requests)
        .groupBy("batch_id", "valid", "error")
        .agg(F.expr("count(*) AS times"), F.expr("min(property_index) AS first_index"))
        .groupBy("batch_id")
        .agg(
            F.expr("sum(times) AS requests"),
            F.expr("sum(IF(valid, times, 0)) AS accepted"),
            F.expr("sum(IF(valid, 0, times)) AS rejected"),
            F.expr("min(first_index) FILTER (WHERE NOT valid) AS first_rejected_index"),
            F.expr("min_by(error, struct(valid, -times, error)) AS top_error"),
        )
    )


def count_feature_faults(requests: DataFrame) -> DataFrame:
    """Count the requests in which each input is missing, null or of the wrong type, and the affected batches."""
    fault_exprs = {
        key: F.when(F.isnull(_payload_field(name)), "absent")
        .when(is_json_null(_payload_field(name)), "null_valued")
        .when(F.isnull(name), "wrong_type")
        for name, key in zip(INPUT_COLUMNS, REQUIRED_FEATURES)
    }
    all_features = create_local_dataframe(
        requests.sparkSession, [(key,) for key in fault_exprs], "name string"
    )
    return (
        unpivot_values(
            _with_parsed_inputs(requests), fault_exprs, keep=["request_id", "batch_id"]
        )
        .filter("value IS NOT NULL")
        .distinct()
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy(F.expr("name AS feature"))
        .agg(
            *(
                F.expr(f"count_if(value = '{fault}') AS {fault}")
                for fault in _FAULT_TYPES
            ),
            F.expr("count(DISTINCT batch_id) AS batches"),
        )
    )


def _metadata_columns(requests: DataFrame) -> list[str]:
    return [name for name in requests.columns if name != "payload"]


def _payload_field(name: str) -> str:
    return f"_body.{SOURCE_NAMES[name]}"


def _with_parsed_inputs(requests: DataFrame) -> DataFrame:
    inputs = {
        name: (
            json_text(_payload_field(name))
            if name in CATEGORICAL_INPUTS
            else json_number(_payload_field(name), flags=True)
        )
        for name in INPUT_COLUMNS
    }
    return requests.withColumn(
        "_body", parse_strict_object("payload", REQUIRED_FEATURES)
    ).withColumns(inputs)


def _violates_rule(rule: Rule) -> Column:
    """Return whether a request violates ``rule``. Unlike a stored listing, a request must always supply a number."""
    is_invalid_number = (
        ~is_json_integer(_payload_field(rule.column))
        if rule.whole
        else F.isnull(rule.column)
    )
    return is_invalid_number | rule.is_broken()
