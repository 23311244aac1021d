"""Deterministic, exact-size samples, splits and folds.

A seeded hash of the id defines a random row order that is independent of the storage layout. Buckets of
an exact size are ranges of that order, so only the boundary hashes have to be computed. Rows are then
assigned by comparison with constants, and the table itself is neither sorted nor shuffled.
Rows with the same uid always fall into the same bucket. Samples, splits and folds use independent orders.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.functions.bands import is_valid_band
from homeband.operators.order_statistics import OrderStatistics
from homeband.schema import BANDS, SEED

TEST_FRACTION = Fraction(1, 5)

_BAND_STRATA = {band: f"price_range = '{band}'" for band in BANDS}

# Convert the timestamp_ntz via an interval, so that DST changes in the session time zone cannot affect it.
_SENT_MICROSECONDS = (
    "bigint(CAST(sent_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(19, 6)) * 1000000)"
)


def draw(key: str, seed: int, salt: str) -> str:
    """Build the SQL for a seeded random sort key. xxHash64 is one-to-one on bigints, so ids never collide."""
    return f"xxhash64('{salt}', {seed:d}, {key})"


class _StratifiedRandomOrder:
    """A random ordering of listings within each of a few ``strata``, which are given as SQL conditions."""

    def __init__(
        self, listings: DataFrame, strata: Mapping[str, str], seed: int, salt: str
    ):
        self._strata = strata
        self._draw = draw("uid", seed, salt)
        series = {
            name: F.expr(f"IF({condition}, {self._draw}, NULL)")
            for name, condition in strata.items()
        }
        self._draws = OrderStatistics(listings, series)
        self.sizes = self._draws.sizes

    def cut(self, *specs: Mapping[str, Sequence[int]]) -> list[Column]:
        """Return a 0-based bucket index column per spec. A spec maps each stratum to the ranks to split after."""
        boundaries = self._draws.at(
            {
                (name, rank)
                for spec in specs
                for name in spec
                for rank in spec[name]
                if rank
            }
        )

        def build_bucket_case(name: str, split_ranks: Sequence[int]) -> str:
            indicators = [
                f"int({self._draw} > {boundaries[name, rank]}L)" if rank else "1"
                for rank in split_ranks
            ]
            return f"WHEN {self._strata[name]} THEN {' + '.join(indicators)}"

        return [
            F.expr(
                f"CASE {' '.join(build_bucket_case(*stratum) for stratum in spec.items())} END"
            )
            for spec in specs
        ]


def allocate_proportional_quotas(
    sizes: Mapping[str, int], sample_size: int
) -> dict[str, int]:
    """Allocate ``sample_size`` proportionally by the largest remainder method, breaking ties by input order."""
    total = max(sum(sizes.values()), 1)
    quotas = {name: size * sample_size // total for name, size in sizes.items()}
    by_remainder = sorted(sizes, key=lambda name: -(sizes[name] * sample_size % total))
    for name in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def exact_sample(listings: DataFrame, size: int | None, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` listings without replacement; return all if there are fewer or ``size`` is None."""
    if size is None:
        return listings
    if size < 0:
        raise ValueError(f"A sample size cannot be negative: {size}")
    order = _StratifiedRandomOrder(listings, {"all": "true"}, seed, "sample")
    if order.sizes["all"] <= size:
        return listings
    (bucket,) = order.cut({"all": [size]})
    return listings.filter(bucket == 0)


def stratified_sample(listings: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` listings with a valid band, stratified by band; return all of them if there are fewer."""
    order = _StratifiedRandomOrder(listings, _BAND_STRATA, seed, "stratified sample")
    quotas = allocate_proportional_quotas(
        order.sizes, min(size, sum(order.sizes.values()))
    )
    (bucket,) = order.cut({band: [quota] for band, quota in quotas.items()})
    return listings.filter(bucket == 0)


def with_split_assignment(
    listings: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return listings with a valid band, assigned to the 'train' or 'test' ``subset`` and stratified by band."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}."
        )
    order = _StratifiedRandomOrder(listings, _BAND_STRATA, seed, "split")
    quotas = allocate_proportional_quotas(
        order.sizes, math.ceil(test_fraction * sum(order.sizes.values()))
    )
    (bucket,) = order.cut({band: [quota] for band, quota in quotas.items()})
    return listings.filter(is_valid_band("price_range")).withColumn(
        "subset", F.when(bucket == 0, "test").otherwise("train")
    )


def train_test_split(
    listings: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a stratified split."""
    assigned = with_split_assignment(listings, test_fraction, seed)
    return assigned.filter("subset = 'train'").drop("subset"), assigned.filter(
        "subset = 'test'"
    ).drop("subset")


def is_in_latest_fraction(
    feed: DataFrame, condition: Column, fraction: Fraction = TEST_FRACTION
) -> Column:
    """Return a non-null predicate for the latest ``fraction`` (rounded up) of the rows matching ``condition``.

    Rows are ordered by ``sent_at``, then by the unique ``feed_id``. Only the cutoff is computed; nothing is sorted.
    """
    sent_micros = F.expr(_SENT_MICROSECONDS)
    time_stats = OrderStatistics(feed.filter(condition), {"sent": sent_micros})
    target_count = math.ceil(fraction * time_stats.sizes["sent"])
    if not target_count:
        return F.lit(False)
    (cutoff_micros,) = time_stats.at(
        [("sent", time_stats.sizes["sent"] - target_count + 1)]
    ).values()
    predicates = {
        "tied": sent_micros == cutoff_micros,
        "later": sent_micros > cutoff_micros,
    }
    id_stats = OrderStatistics(
        feed.filter(condition),
        {
            name: F.when(predicate, F.col("feed_id"))
            for name, predicate in predicates.items()
        },
    )
    (cutoff_id,) = id_stats.at(
        [("tied", sum(id_stats.sizes.values()) - target_count + 1)]
    ).values()
    return (
        condition
        & (predicates["later"] | (predicates["tied"] & (F.col("feed_id") >= cutoff_id)))
    ).eqNullSafe(True)


def with_folds(
    listings: DataFrame, fold_counts: Mapping[str, int], seed: int = SEED
) -> DataFrame:
    """Return listings with a valid band, adding one fold index column per entry of ``fold_counts``.

    Within each band the folds of a column differ in size by at most one.
    """
    if min(fold_counts.values()) < 2:
        raise ValueError(f"There must be at least two folds: {dict(fold_counts)}")
    order = _StratifiedRandomOrder(listings, _BAND_STRATA, seed, "folds")
    fold_columns = order.cut(
        *(
            _fold_boundaries(order.sizes, num_folds)
            for num_folds in fold_counts.values()
        )
    )
    return listings.filter(is_valid_band("price_range")).withColumns(
        dict(zip(fold_counts, fold_columns))
    )


def _fold_boundaries(sizes: Mapping[str, int], num_folds: int) -> dict[str, list[int]]:
    """Compute even fold boundaries per stratum. Remainder rows are assigned round-robin to balance fold totals."""
    boundaries, offset = {}, 0
    for name, size in sizes.items():
        fold_sizes = [
            size // num_folds + ((fold - offset) % num_folds < size % num_folds)
            for fold in range(num_folds)
        ]
        boundaries[name] = [sum(fold_sizes[:fold]) for fold in range(1, num_folds)]
        offset += size
    return boundaries
