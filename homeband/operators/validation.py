"""Validate typed listings against the scoring rules."""

from pyspark.sql import DataFrame

from homeband.functions.rules import RULES, first_error
from homeband.schema import INPUT_COLUMNS, require_columns


def with_validation_error(listings: DataFrame) -> DataFrame:
    """Add ``error``, the message of the first violated rule. Raise if an input column is missing."""
    require_columns(listings, INPUT_COLUMNS)
    return listings.withColumn("error", first_error())


def count_rule_violations(listings: DataFrame) -> DataFrame:
    """Count each rule's violations: in total, due to a missing value, and as a listing's first failure."""
    count_exprs = ", ".join(
        f"""struct({rule_no} AS rule_no, '{rule.column}' AS column_name,
                   count_if(_bad_{rule.column}) AS violations,
                   count_if(_bad_{rule.column} AND ({rule.column} IS NULL OR isnan({rule.column}))) AS for_missing,
                   count_if(error = '{rule.message}') AS first_failures)"""
        for rule_no, rule in enumerate(RULES, start=1)
    )
    violation_flags = {f"_bad_{rule.column}": rule.is_broken() for rule in RULES}
    return (
        with_validation_error(listings)
        .withColumns(violation_flags)
        .selectExpr(f"inline(array({count_exprs}))")
    )
