"""Z-ordering of listings, which places similar rows together for cache locality.

A forest's nodes and their histograms are far larger than the CPU cache. Similar rows visit the same nodes, so
processing them consecutively avoids many cache misses. No rows are dropped or merged.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.session import create_local_dataframe

# Maps each numeric feature to the seven boundaries that split it into eight quantile buckets.
Octiles = Mapping[str, Sequence[float]]

_OCTILE_SAMPLE_ROWS = 4096
_CELL_FEATURES = 15
_KEY_BITS = 63


def estimate_octiles(df: DataFrame, columns: Sequence[str]) -> Octiles:
    """Estimate octiles from the rows with the lowest id hashes. Used only to order rows, not as split thresholds."""
    sample = (
        df.orderBy(F.xxhash64("uid"), *columns)
        .limit(_OCTILE_SAMPLE_ROWS)
        .select("uid", *columns)
        .toArrow()
    )
    values_by_column = {name: sample[name].to_numpy().astype(float) for name in columns}
    return {
        name: np.quantile(
            values[np.isfinite(values)], np.arange(1, 8) / 8, method="lower"
        ).tolist()
        for name, values in values_by_column.items()
        if np.isfinite(values).any()
    }


def sort_by_z_order(df: DataFrame, octiles: Octiles, *tiebreakers: str) -> DataFrame:
    """Sort each partition in Z-order: by which half of each feature a row falls in, then by quartile and octile."""
    keys = _z_order_keys(octiles)
    return df.withColumns(keys).sortWithinPartitions(*keys, *tiebreakers).drop(*keys)


def repartition_by_z_order(
    df: DataFrame, octiles: Octiles, num_partitions: int
) -> DataFrame:
    """Repartition into balanced, sorted Z-order ranges. Unlike sampled ranges, these depend only on the data.

    Rows are placed within their cell by id hash, so a cell larger than one partition is spread across several.
    """
    cell_df = df.withColumn("_cell", _cell(octiles))
    cells, sizes = zip(*sorted(cell_df.groupBy("_cell").count().collect()))
    cell_ranges = zip(cells, accumulate(sizes, initial=0), sizes)
    ranges_df = create_local_dataframe(
        df.sparkSession, cell_ranges, "_cell bigint, _start bigint, _size bigint"
    )
    partition_id = F.expr(
        f"int((_start + pmod(xxhash64(uid), _size)) * {num_partitions} DIV {sum(sizes)})"
    )
    partitioned_df = cell_df.join(F.broadcast(ranges_df), "_cell").repartitionById(
        num_partitions, partition_id
    )
    return sort_by_z_order(partitioned_df.select(*df.columns), octiles, "uid")


def _cell(octiles: Octiles) -> Column:
    """Build a cell id with one bit per leading feature, set when the value is above the median.

    The id uses the low-order bits to avoid collisions in hash joins.
    """
    medians = [(name, boundaries[3]) for name, boundaries in octiles.items()][
        :_CELL_FEATURES
    ]
    bits = (
        f"IF({name} > {median!r}D, {1 << position}L, 0L)"
        for position, (name, median) in enumerate(reversed(medians))
    )
    return F.expr(" | ".join(bits))


def _z_order_keys(octiles: Octiles) -> dict[str, Column]:
    """Build Z-order sort keys, packed into as few bigints as possible. A sort only reads rows whose first key ties.

    The feature bits are combined in a loop, because inlining every branch generates more code than the JVM compiles.
    """
    num_features, keys = len(octiles), {}
    spread_bits = [
        sum((bucket >> bit & 1) << bit * num_features for bit in range(3))
        for bucket in range(8)
    ]
    for bit_offset in reversed(range(0, 3 * num_features, _KEY_BITS)):
        feature_exprs = (
            _bucket_lookup_sql(
                name,
                boundaries,
                [
                    (bits << position >> bit_offset) % 2**_KEY_BITS
                    for bits in spread_bits
                ],
            )
            for position, (name, boundaries) in enumerate(reversed(octiles.items()))
        )
        keys[f"_likeness_{bit_offset}"] = F.expr(
            f"aggregate(array({', '.join(feature_exprs)}), 0L, (_a, _b) -> _a | _b)"
        )
    return keys


def _bucket_lookup_sql(
    column: str, boundaries: Sequence[float], values: Sequence[int]
) -> str:
    """Build binary search SQL that indexes ``values`` by the number of ascending ``boundaries`` the column exceeds."""
    if not boundaries:
        return f"{values[0]}L"
    mid = len(boundaries) // 2
    upper_sql = _bucket_lookup_sql(column, boundaries[mid + 1 :], values[mid + 1 :])
    return f"IF({column} > {boundaries[mid]!r}D, {upper_sql}, {_bucket_lookup_sql(column, boundaries[:mid], values)})"
