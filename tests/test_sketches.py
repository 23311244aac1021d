"""Tests that sketch estimates match exact results within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest

from homeband.operators import sketches
from homeband.queries import estimates
from homeband.queries.text import DESCRIPTION_LEMMAS_SQL
from homeband.schema import LISTING_COLUMNS, NUMERIC_INPUTS
from homeband.sources.tables import load
from tests.comparing import collect_by_key, run_sql


@pytest.fixture(params=["tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_median_within_tolerance(estimate, column):
    values = np.array(column.to_pylist(), dtype=float)
    values = values[np.isfinite(values)]
    assert estimate.present == len(values)
    if len(values):
        assert values.min() <= estimate.approx_median <= values.max()
        max_tail_count = max(
            (values < estimate.approx_median).sum(),
            (values > estimate.approx_median).sum(),
        )
        assert max_tail_count <= 0.501 * len(values) + 1
    else:
        assert estimate.approx_median is None


def assert_frequent_lemmas_match(actual, exact_counts):
    total = exact_counts.total()
    assert {
        lemma for lemma, count in exact_counts.items() if count >= 0.005 * total
    } <= actual.keys()
    for lemma, row in actual.items():
        assert exact_counts[lemma] >= 0.004 * total
        assert abs(row.approx_occurrences - exact_counts[lemma]) <= 0.001 * total
        assert row.total_lemmas == total


def test_approx_medians(spark, folder):
    listings = load(spark, folder, "listings").toArrow()

    medians = collect_by_key(estimates.approx_fill_values(spark, folder), "column_name")

    assert medians.keys() == set(NUMERIC_INPUTS)
    for name, estimate in medians.items():
        assert_median_within_tolerance(estimate, listings[name])


def test_approx_median_when_input_exceeds_sketch_capacity(spark):
    lot_sizes_df = spark.range(0, 1_000_000, numPartitions=12).selectExpr(
        "exp(id / 1e5) AS lot_size_sq_ft"
    )

    assert_median_within_tolerance(
        sketches.approx_medians(lot_sizes_df).first(),
        lot_sizes_df.toArrow()["lot_size_sq_ft"],
    )


def test_approx_cardinalities(spark, folder):
    listings = load(spark, folder, "listings").toArrow()

    counts = collect_by_key(
        estimates.approx_column_cardinality(spark, folder), "column_name"
    )

    assert counts.keys() == set(LISTING_COLUMNS)
    for name, estimate in counts.items():
        values = [
            value
            for value in listings[name].to_pylist()
            if value is not None and value == value
        ]
        assert estimate.present == len(values)
        assert estimate.approx_distinct == pytest.approx(len(set(values)), rel=0.03)


def test_approx_frequent_lemmas(spark, folder):
    exact_counts = Counter(
        lemma
        for _, lemmas, _ in run_sql(folder, DESCRIPTION_LEMMAS_SQL).fetchall()
        for lemma in lemmas
    )

    assert_frequent_lemmas_match(
        collect_by_key(estimates.approx_frequent_lemmas(spark, folder), "lemma"),
        exact_counts,
    )


def test_approx_frequent_lemmas_when_input_exceeds_sketch_capacity(spark):
    lemmas_df = spark.range(0, 200_000, numPartitions=6).selectExpr(
        "array('rare' || id, 'common' || int(log(1.1, 1 + id * 7919 % 200000))) AS lemmas"
    )
    exact_counts = Counter(
        lemmas_df.toArrow()["lemmas"].combine_chunks().flatten().to_pylist()
    )

    assert_frequent_lemmas_match(
        collect_by_key(sketches.approx_frequent_lemmas(lemmas_df), "lemma"),
        exact_counts,
    )
