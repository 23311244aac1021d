"""Exact order statistics (k-th smallest values) for tables of any size, without a global sort.

Spark's exact ``percentile`` collects a column's distinct values in one task. Here each scan instead builds
a histogram, and the next one refines only the bin containing a requested rank. A scan narrows the search
up to 16,384-fold, so about four scans suffice for a trillion rows. Only bin counts are shuffled or collected.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1 << 14

# The value range is unknown on the first scan. Doubles use logarithmic bins, so that outliers do not
# push all other values into one bin; 64-bit hashes are uniform and are binned by their leading bits.
_INITIAL_BIN_EXPRS = {
    "double": "floor(256 * signum(value) * least(log1p(abs(value)), 32))",
    "bigint": "shiftright(value, 54)",
}

Rank = tuple[str, int]


class _ValueRange(NamedTuple):
    """A range of a series from ``low`` to ``high``, containing ``rows`` values and preceded by ``below`` values."""

    series: int
    low: float
    high: float
    rows: int
    below: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the range's bounds determine it, otherwise None."""
        if self.low == self.high or rank == self.below + 1:
            return self.low
        return self.high if rank == self.below + self.rows else None


class OrderStatistics:
    """Order statistics for a few named ``series`` of one DataFrame, all finite doubles or all hashes.

    Nulls are ignored. ``sizes`` holds the non-null count of each series.
    """

    def __init__(
        self, df: DataFrame, series: Mapping[str, Column], num_bins: int = BINS
    ):
        self._numbers = {name: index for index, name in enumerate(series)}
        self._wide = df.select(*series.values()).toDF(
            *(f"s{index}" for index in range(len(series)))
        )
        self._type = self._wide.dtypes[0][1]
        self._bins = num_bins
        values_df = self._values(range(len(series))).selectExpr(
            "place AS search", "value"
        )
        self._first = _compute_histograms(
            values_df, _INITIAL_BIN_EXPRS[self._type], len(series)
        )
        self.sizes = {
            name: _histogram_row_count(histogram)
            for name, histogram in zip(series, self._first)
        }

    def at(self, ranks: Iterable[Rank]) -> dict[Rank, float]:
        """Return the value at each ``(name, rank)``. Ranks are 1-based and all share the same scans."""
        ranges = {
            (name, rank): _find_bin_for_rank(
                self._first[self._numbers[name]], self._numbers[name], 0, rank
            )
            for name, rank in ranks
        }
        while unresolved := {
            key: value_range
            for key, value_range in ranges.items()
            if value_range.value_at(key[1]) is None
        }:
            histograms = self._look_into(sorted(set(unresolved.values())))
            for (name, rank), value_range in unresolved.items():
                ranges[name, rank] = _find_bin_for_rank(
                    histograms[value_range], value_range.series, value_range.below, rank
                )
        return {
            (name, rank): value_range.value_at(rank)
            for (name, rank), value_range in ranges.items()
        }

    def _values(self, series_indices: Iterable[int]) -> DataFrame:
        columns = ", ".join(f"s{index}" for index in series_indices)
        return self._wide.selectExpr(f"posexplode(array({columns})) AS (place, value)")

    def _look_into(self, ranges: Sequence[_ValueRange]) -> dict[_ValueRange, pa.Table]:
        """Compute a finer histogram for each range. Ranges with few rows get one bin per distinct value."""
        series_indices = sorted({value_range.series for value_range in ranges})
        search_cases, bin_cases = [], []
        for search_id, value_range in enumerate(ranges):
            low, high = (
                f"{self._type}('{bound!r}')"
                for bound in (value_range.low, value_range.high)
            )
            width = (
                value_range.high / self._bins - value_range.low / self._bins
                if value_range.rows > self._bins
                else 0
            )
            equal_width_bin = (
                f"floor(value / double('{width!r}') - {low} / double('{width!r}'))"
            )
            in_range = f"place = {series_indices.index(value_range.series)} AND value >= {low} AND value <= {high}"
            search_cases.append(f"WHEN {in_range} THEN {search_id}")
            bin_cases.append(
                f"WHEN {search_id} THEN {equal_width_bin if width else 'value'}"
            )
        values_df = self._values(series_indices).selectExpr(
            f"CASE {' '.join(search_cases)} END AS search", "value"
        )
        histograms = _compute_histograms(
            values_df, f"CASE search {' '.join(bin_cases)} END", len(ranges)
        )
        if [_histogram_row_count(histogram) for histogram in histograms] != [
            value_range.rows for value_range in ranges
        ]:
            raise RuntimeError("The input changed between two scans.")
        return dict(zip(ranges, histograms))


def _compute_histograms(
    values_df: DataFrame, bin_expr: str, num_searches: int
) -> list[pa.Table]:
    """Return one histogram per search, with the bounds and row count of each non-empty bin in ascending order."""
    bin_stats = (
        values_df.filter("search IS NOT NULL AND value IS NOT NULL")
        .groupBy("search", F.expr(f"{bin_expr} AS bin"))
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("count(*) AS rows"),
        )
        .toArrow()
        .sort_by("low")
    )
    return [
        bin_stats.filter(pc.equal(bin_stats["search"], search_id))
        for search_id in range(num_searches)
    ]


def _histogram_row_count(histogram: pa.Table) -> int:
    return int(histogram["rows"].to_numpy().sum())


def _find_bin_for_rank(
    histogram: pa.Table, series_index: int, rank_offset: int, rank: int
) -> _ValueRange:
    cumulative_counts = rank_offset + np.cumsum(histogram["rows"].to_numpy())
    bin_index = int(np.searchsorted(cumulative_counts, rank))
    low, high, row_count = (
        histogram[name][bin_index].as_py() for name in ("low", "high", "rows")
    )
    return _ValueRange(
        series_index,
        low,
        high,
        row_count,
        int(cumulative_counts[bin_index]) - row_count,
    )
