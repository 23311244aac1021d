"""Split CSV records and cast their fields to the declared types.

``from_csv`` cannot report an unclosed quote, and Spark's casts accept text such as ``yes`` or ``' 4'``
while rejecting ``4.0`` as an integer, so both steps are implemented here. They operate on arrays of fields
because per-column expressions make the generated method too large for the JVM to compile.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that represent a missing value in CSV exports.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_NEXT_FIELD = rf'\G("{_QUOTED_TEXT}"[^,]*+|(?!")[^,]*+),'
_VALID_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,\r\n]*+)'
_NEXT_RECORD = (
    rf"(?=[^\r\n])(?:{_VALID_FIELD}(?:,{_VALID_FIELD})*+(?![^\r\n])|[^\r\n]++)"
)
_DIGITS = r"\A\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ZERO_MANTISSA = r"\A[^1-9eE]*+(?:[eE]|\z)"
_BOOLEAN = r"\A(?i:true|false|1|0)\z"


def extract_raw_records(text: Column) -> Column:
    """Extract the records from a chunk of CSV text. A record with malformed quoting consumes only its own line."""
    return F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 0)


def extract_raw_fields(record: Column) -> Column:
    """Extract a record's fields with quotes intact, stopping at the first unparseable field."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD), 1)


def is_malformed(record: Column, fields: Column, max_fields: Column) -> Column:
    """Check whether the record exceeds ``max_fields`` or an unclosed quote stopped ``extract_raw_fields`` early."""
    return (F.size(fields) > max_fields) | (
        F.octet_length(F.array_join(fields, ",")) != F.octet_length(record)
    )


def unquote_fields(fields: str) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in an array of raw fields."""
    unquoted_sql = rf"""regexp_replace(field, r'\A"({_QUOTED_TEXT})"', '$1')"""
    return _transform_fields(
        fields,
        f"""IF(startswith(field, '"'), replace({unquoted_sql}, '""', '"'), field)""",
    )


def replace_null_tokens(fields: str) -> Column:
    """Replace ``NULL_TOKENS`` with null in an array of fields."""
    return _transform_fields(fields, f"IF(field IN {NULL_TOKENS}, NULL, field)")


def cast_fields(fields: str, data_type: str) -> Column:
    """Cast an array of fields to ``data_type``. Invalid values become null."""
    cast_sql = f"try_cast(field AS {data_type})"
    abs_sql = "abs(try_cast(field AS double))"
    if data_type == "string":
        return F.expr(fields)
    if data_type == "boolean":
        return _transform_fields(
            fields, f"IF(field RLIKE r'{_BOOLEAN}', {cast_sql}, NULL)"
        )
    if data_type == "double":
        return _transform_fields(
            fields,
            f"IF(field RLIKE r'{_DECIMAL}' AND {abs_sql} < double('inf'), {cast_sql}, NULL)",
        )
    # Cast whole numbers such as 4.0 via decimal, because a double cannot represent every 64-bit id.
    decimal_sql = "try_cast(field AS decimal(38, 18))"
    return _transform_fields(
        fields,
        f"""CASE WHEN field RLIKE r'{_DIGITS}' THEN {cast_sql}
                 WHEN field NOT RLIKE r'{_DECIMAL}' THEN NULL
                 WHEN field RLIKE r'{_ZERO_MANTISSA}' THEN 0
                 WHEN {abs_sql} >= 1 AND {abs_sql} < 1e19 AND {decimal_sql} % 1 = 0 THEN try_cast({decimal_sql} AS {data_type})
            END""",
    )


def _transform_fields(fields: str, field_expr: str) -> Column:
    return F.expr(f"transform({fields}, field -> {field_expr})")
