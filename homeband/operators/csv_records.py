"""Parse raw CSV records into typed listings, validating every record and field."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.functions.csv_fields import (
    is_malformed,
    extract_raw_fields,
    cast_fields,
    unquote_fields,
    replace_null_tokens,
)
from homeband.schema import LISTING_COLUMNS, LISTING_FIELDS, Field

PROBLEMS = ("malformed", "bad_uid", "bad_value")
LOADED_COLUMNS = ("record_id", "file_name", *LISTING_COLUMNS)
QUARANTINE_COLUMNS = ("record_id", "file_name", "problem", "csv_text")


def is_empty_or_header() -> Column:
    """Check whether ``csv_text`` is null, empty or a header row."""
    return F.expr(
        """coalesce(csv_text, '') = '' OR substring_index(csv_text, ',', 1) IN ('uid', '"uid"')"""
    )


def split_records(
    raw_df: DataFrame, columns: Iterable[str] = LISTING_COLUMNS
) -> DataFrame:
    """Split raw records into string ``columns`` and a ``malformed`` flag. Absent fields and null tokens become null.

    Fields are read in schema order unless a ``header`` column lists their names.
    """
    text = F.col("csv_text")
    header = (
        F.col("header") if "header" in raw_df.columns else F.lit(list(LISTING_COLUMNS))
    )
    return (
        raw_df.withColumn("fields", extract_raw_fields(text))
        .withColumns(
            {
                "malformed": is_malformed(text, F.col("fields"), F.size(header)),
                "fields": unquote_fields("fields"),
            }
        )
        .withColumn("fields", replace_null_tokens("fields"))
        .withColumns(
            {
                name: F.get("fields", F.array_position(header, name).cast("int") - 1)
                for name in columns
            }
        )
        .drop("fields", "header")
    )


def cast_records(split_df: DataFrame) -> DataFrame:
    """Cast split records to the listing schema and record the first validation error, if any, in ``problem``.

    Invalid records have null listing columns and keep their ``csv_text``; valid records have a null ``csv_text``.
    """
    fields = _existing_fields(split_df)
    problem = F.expr(
        "CASE WHEN malformed THEN 'malformed' WHEN _typed_uid IS NULL THEN 'bad_uid' "
        f"WHEN {' OR '.join(map(_cast_failed_sql, fields))} THEN 'bad_value' END"
    )
    values = {
        field.name: F.expr(f"IF(problem IS NULL, _typed_{field.name}, NULL)")
        for field in fields
    }
    return (
        _with_typed_columns(split_df)
        .withColumn("problem", problem)
        .withColumns(
            {**values, "csv_text": F.expr("IF(problem IS NULL, NULL, csv_text)")}
        )
        .drop("malformed", *(f"_typed_{field.name}" for field in fields))
    )


def destination() -> Column:
    """Return a typed record's destination: 'listings' if it is valid, otherwise 'quarantine'."""
    return F.expr("IF(problem IS NULL, 'listings', 'quarantine')")


def field_quality(split_df: DataFrame) -> DataFrame:
    """Count nulls and cast failures per file and column, excluding malformed records."""
    column_stats_sql = ", ".join(
        f"struct('{field.name}' AS column_name, count(*) AS records, "
        f"count_if({field.name} IS NULL) AS null_fields, count_if({_cast_failed_sql(field)}) AS unfit_fields)"
        for field in _existing_fields(split_df)
    )
    # Predicate pushdown would move a plain filter below the projections and split every record twice.
    return (
        _with_typed_columns(split_df)
        .groupBy("file_name", "malformed")
        .agg(F.expr(f"array({column_stats_sql}) AS columns"))
        .selectExpr("file_name", "inline(IF(malformed, NULL, columns))")
    )


def _existing_fields(split_df: DataFrame) -> list[Field]:
    columns = split_df.columns
    return [field for field in LISTING_FIELDS if field.name in columns]


def _with_typed_columns(split_df: DataFrame) -> DataFrame:
    names_by_type, typed_cols = defaultdict(list), {}
    for field in _existing_fields(split_df):
        typed_cols[f"_typed_{field.name}"] = F.expr(
            f"get(_{field.type}, {len(names_by_type[field.type])})"
        )
        names_by_type[field.type].append(field.name)
    arrays = {
        f"_{dtype}": cast_fields(f"array({', '.join(names)})", dtype)
        for dtype, names in names_by_type.items()
    }
    return split_df.withColumns(arrays).withColumns(typed_cols).drop(*arrays)


def _cast_failed_sql(field: Field) -> str:
    return f"({field.name} IS NOT NULL AND _typed_{field.name} IS NULL)"
