"""Column expressions for price bands and their class probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeband.functions.numbers import finite_or_null
from homeband.schema import BANDS

_BANDS_SQL = ", ".join(f"'{band}'" for band in BANDS)


def is_valid_band(label_col: str) -> Column:
    """Check whether ``label_col`` exactly matches one of the five bands."""
    return F.expr(f"{label_col} IN ({_BANDS_SQL})")


def band_code(label_col: str) -> Column:
    """Return the band code, 1 (cheapest) to 5, or null for an invalid band."""
    return _encode_band(label_col, 1)


def band_index(label_col: str) -> Column:
    """Return the band index, 0 to 4, or null for an invalid band."""
    return _encode_band(label_col, 0)


def band_from_index(index: str) -> Column:
    """Return the band label for a zero-based index."""
    return F.expr(f"get(array({_BANDS_SQL}), int({index}))")


def argmax_band(scores_col: str) -> Column:
    """Return the highest-scoring band, given five scores in band order. Ties go to the cheaper band."""
    return band_from_index(f"array_position({scores_col}, array_max({scores_col})) - 1")


def confidence(probs_col: str) -> Column:
    """Return the maximum finite probability, or null if there is none. Only arrays with NaN or infinity are copied."""
    filtered_sql = (
        f"array_remove(array_remove({probs_col}, double('nan')), double('inf'))"
    )
    return F.coalesce(
        finite_or_null(f"array_max({probs_col})"),
        finite_or_null(f"array_max({filtered_sql})"),
    )


def _encode_band(label_col: str, start: int) -> Column:
    cases = " ".join(
        f"WHEN '{band}' THEN {code}" for code, band in enumerate(BANDS, start)
    )
    return F.expr(f"CASE {label_col} {cases} END")
