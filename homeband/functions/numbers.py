"""Numeric expressions with consistent handling of missing values and division by zero."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(expr: str) -> Column:
    """Cast a column or SQL expression to double, replacing NaN and infinity with null."""
    return F.expr(f"IF(abs(double({expr})) < double('inf'), double({expr}), NULL)")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the ratio of two counts with half-even rounding, or null if the denominator is zero."""
    ratio = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.bround(ratio, decimals).cast("double")


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return F.expr(" + ".join(f"int({column} IS NULL)" for column in columns))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
