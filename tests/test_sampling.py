import math
from collections import Counter
from fractions import Fraction

import pytest

from homeband.operators import sampling
from homeband.queries.sampling import (
    sample_listings,
    stratified_folds,
    stratified_split,
)
from homeband.schema import BANDS
from homeband.sources.tables import load
from tests.comparing import assert_same_rows, collect_by_key, get_executed_plan
from tests.samples import LOW, MIDDLE, SECOND, TOP, listing, table


@pytest.fixture(scope="module")
def listings(spark, tables):
    return collect_by_key(load(spark, tables, "listings"), "uid")


def assign_deciles(uids):
    return {uid: 10 * rank // len(uids) for rank, uid in enumerate(sorted(uids))}


def test_sample_split_and_folds_are_independent(spark, tables):
    holdout_df = stratified_split(spark, tables).filter("subset = 'test'").select("uid")

    folds_df = sampling.with_folds(load(spark, tables, "listings"), {"fold": 5})

    assert 150 < sample_listings(spark, tables).join(holdout_df, "uid").count() < 250
    assert (
        0.15
        < folds_df.filter("fold = 0").join(holdout_df, "uid").count()
        / holdout_df.count()
        < 0.25
    )


def test_sample_has_exact_size_and_matches_source_distribution(spark, tables, listings):
    sample = collect_by_key(sample_listings(spark, tables), "uid")

    assert len(sample) == 1000
    assert_same_rows(sample.values(), [listings[uid] for uid in sample])
    for get_group in (
        assign_deciles(listings).get,
        lambda uid: listings[uid].city,
        lambda uid: listings[uid].price_range,
    ):
        sample_counts, source_counts = Counter(map(get_group, sample)), Counter(
            map(get_group, listings)
        )
        assert (
            max(
                abs(sample_counts[group] / 1000 - count / len(listings))
                for group, count in source_counts.items()
            )
            < 0.05
        )


@pytest.mark.parametrize(
    ("size", "expected"), [(0, 0), (1, 1), (6, 6), (7, 7), (50, 7), (None, 7)]
)
def test_exact_sample_handles_boundary_sizes(spark, size, expected):
    assert (
        sampling.exact_sample(
            table(spark, "listings", map(listing, range(7))), size
        ).count()
        == expected
    )


def test_sampling_depends_on_seed_but_not_on_partitioning_or_row_order(spark, tables):
    listings_df = load(spark, tables, "listings")
    shuffled_df = listings_df.repartition(5, "city").sortWithinPartitions("latitude")

    def collect_sample(df, seed):
        assigned_df = sampling.with_folds(
            sampling.with_split_assignment(df, seed=seed), {"fold": 4}, seed
        )
        return set(
            sampling.exact_sample(assigned_df, 2000, seed)
            .select("uid", "subset", "fold")
            .collect()
        )

    assert (
        collect_sample(listings_df, 42)
        == collect_sample(shuffled_df, 42)
        != collect_sample(listings_df, 43)
    )


def test_stratified_split_fills_band_quotas_randomly_without_shuffle(
    spark, tables, listings
):
    split_df = stratified_split(spark, tables)
    rows = collect_by_key(split_df, "uid")
    band_counts = Counter(
        row.price_range for row in listings.values() if row.price_range in BANDS
    )
    total = band_counts.total()
    holdout_rows = [row for row in rows.values() if row.subset == "test"]

    assert len(rows) == total
    assert len(holdout_rows) == math.ceil(total / 5)
    for band, count in Counter(row.price_range for row in holdout_rows).items():
        assert abs(count - band_counts[band] * len(holdout_rows) / total) < 1
    decile_by_uid = assign_deciles(rows)
    for count in Counter(decile_by_uid[row.uid] for row in holdout_rows).values():
        assert abs(count - total / 50) < 4 * math.sqrt(total / 10 * 0.2 * 0.8)
    assert "Exchange" not in get_executed_plan(split_df)


def test_quota_allocation_uses_largest_remainder_and_breaks_ties_by_lower_band():
    assert sampling.allocate_proportional_quotas({LOW: 2, SECOND: 4, TOP: 5}, 3) == {
        LOW: 1,
        SECOND: 1,
        TOP: 1,
    }
    assert sampling.allocate_proportional_quotas({LOW: 2, SECOND: 2, TOP: 2}, 2) == {
        LOW: 1,
        SECOND: 1,
        TOP: 0,
    }
    assert sampling.allocate_proportional_quotas({LOW: 0}, 0) == {LOW: 0}


@pytest.mark.parametrize("data", ["tables", "awkward_tables", "empty_tables"])
def test_fold_sizes_differ_by_at_most_one_within_each_band(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = collect_by_key(stratified_folds(spark, folder), "uid")

    labels = collect_by_key(load(spark, folder, "listings"), "uid", "price_range")
    assert rows.keys() == {uid for uid, label in labels.items() if label in BANDS}
    for column, num_folds in (("search_fold", 3), ("final_fold", 5)):
        counts = Counter((row.price_range, row[column]) for row in rows.values())
        sizes_by_band = [
            [counts[band, fold] for fold in range(num_folds)] for band in BANDS
        ]
        assert sum(map(sum, sizes_by_band)) == len(rows)
        assert all(
            max(fold_sizes) - min(fold_sizes) <= 1 for fold_sizes in sizes_by_band
        )


def test_single_labeled_listing_is_assigned_to_test_set(spark):
    train_df, test_df = sampling.train_test_split(
        table(spark, "listings", [listing(1), listing(2, price_range=None)])
    )

    assert (train_df.count(), collect_by_key(test_df, "uid", "price_range")) == (
        0,
        {1: MIDDLE},
    )


def test_rejects_invalid_sampling_arguments(spark):
    df = table(spark, "listings", [listing(1)])
    with pytest.raises(ValueError, match="negative"):
        sampling.exact_sample(df, -1)
    with pytest.raises(ValueError, match="two folds"):
        sampling.with_folds(df, {"fold": 1})
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.with_split_assignment(df, Fraction(3, 2))
