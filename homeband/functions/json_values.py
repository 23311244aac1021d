"""Strict parsing of untrusted JSON objects. Input is only parsed, never executed.

Members are read as strings that preserve their JSON type, so ``"3"``, ``3`` and ``3.0`` all differ. Nested arrays and
objects remain strings, so their contents cannot corrupt sibling fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Before parsing, every string gets a leading colon and every null becomes the string "null:".
_STRING_OR_NULL = r'"((?:[^"\\]++|\\.)*+)"?|(null)'
_TYPE_TAG_REPLACEMENT = '"$2:$1"'


def parse_strict_object(json_col: str, keys: Sequence[str]) -> Column:
    """Parse the top-level ``keys`` into a struct, or return null unless ``json_col`` is exactly one JSON object.

    Missing keys become null fields, and duplicate keys use the last value. Spark's parser ignores anything after the
    first value, so the input is parsed inside an envelope, once as an array element and once as an object member:
    trailing or truncated content makes one of the two fail. The envelope ends with the input's SHA-256 digest, which
    the input cannot contain, so input that closes the envelope early is detected.
    """
    digest = F.sha2(json_col, 256)
    tagged = F.regexp_replace(json_col, _STRING_OR_NULL, _TYPE_TAG_REPLACEMENT)
    envelope = F.concat(
        F.lit('{"list":['),
        json_col,
        F.lit('],"body":'),
        tagged,
        F.lit(',"seal":"'),
        digest,
        F.lit('"}'),
    )
    tagged_ddl, output_ddl = (
        ", ".join(f"`{prefix}{key}`: string" for key in keys) for prefix in (":", "")
    )
    parsed = F.from_json(
        envelope,
        f"body struct<{tagged_ddl}>, seal string, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    valid = F.filter(
        F.array(parsed), lambda x: x["corrupt"].isNull() & (x["seal"] == digest)
    )
    return F.get(valid, 0)["body"].cast(f"struct<{output_ddl}>")


def json_text(member: str) -> Column:
    """Return the member's value if it is a JSON string, otherwise null."""
    return F.expr(f"IF(startswith({member}, ':'), substr({member}, 2), NULL)")


def json_number(member: str, flags: bool = False) -> Column:
    """Return the member's value if it is a JSON number, otherwise null. With ``flags``, booleans map to 1 and 0."""
    # The parser returns a number that overflows a double as "Infinity", including the quotes.
    number_case = f"""WHEN instr('-0123456789"', left({member}, 1)) > 0 THEN double(btrim({member}, '"'))"""
    boolean_cases = (
        f"WHEN {member} = 'true' THEN 1D WHEN {member} = 'false' THEN 0D"
        if flags
        else ""
    )
    return F.expr(f"CASE {number_case} {boolean_cases} END")


def is_json_integer(member: str) -> Column:
    """Check whether the member is a number with no fraction or exponent."""
    return F.expr(f"({member} RLIKE '^-?[0-9]+$') <=> true")


def is_json_null(member: str) -> Column:
    """Check whether the member is present and is an explicit JSON null."""
    return F.expr(f"{member} <=> 'null:'")
