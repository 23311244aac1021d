"""SQL fragments shared by the query modules."""

from collections.abc import Iterable

BAND_LIST = "['0-250000', '250000-350000', '350000-450000', '450000-650000', '650000+']"
BAND_CODE = f"list_position({BAND_LIST}, price_range)"


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` with each ``{name}`` and its 1-based position ``{no}``, and join the results."""
    return separator.join(
        template.format(name=name, no=position)
        for position, name in enumerate(names, start=1)
    )


def union_each(template: str, names: Iterable[str]) -> str:
    """Render ``template`` for each name and combine the statements with UNION ALL."""
    return render_each(template, names, " UNION ALL ")


def round_half_even_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL that rounds ``numerator / denominator`` half to even, using integer arithmetic."""
    scaled = f"({numerator})::HUGEINT * {10**decimals}"
    quotient = f"({scaled} // ({denominator}))"
    twice_remainder = f"2 * ({scaled} % ({denominator}))"
    return f"({quotient} + ({twice_remainder} + {quotient} % 2 > ({denominator}))::INT) / {10**decimals}"


def correlations_sql(table: str, features: Iterable[str], group_by: str = "") -> str:
    """Build SQL for each feature's ``pairs`` count and ``correlation`` with the band code.

    If given, ``group_by`` must end with a comma.
    """
    pairs = union_each(
        f"SELECT {group_by} '{{name}}' AS feature, {{name}}::DOUBLE AS x, {BAND_CODE} AS y FROM {table}",
        features,
    )
    return f"""
SELECT {group_by} feature, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM ({pairs}) WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL"""


def ranked_correlations_sql(table: str, features: Iterable[str]) -> str:
    """Build SQL that ranks the non-null correlations from ``correlations_sql`` in descending order."""
    return f"""
SELECT *, row_number() OVER (ORDER BY correlation DESC, feature)::INT AS correlation_rank
FROM ({correlations_sql(table, features)}) WHERE correlation IS NOT NULL"""
