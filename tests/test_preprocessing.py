from math import nan

import pytest

from homeband.operators import cleaning, encoding
from homeband.session import create_local_dataframe
from tests.comparing import collect_by_key
from tests.samples import listing, table, write_table


def test_mode_breaks_ties_by_smallest_code_point(spark):
    # In UTF-16 the house emoji would sort before the tilde.
    rows = [
        ("\U0001f3e0", "b", True),
        ("～", "B", False),
        (None, None, None),
        (None, None, None),
    ]
    df = create_local_dataframe(
        spark, rows, "city string, home_type string, has_spa boolean"
    )

    assert cleaning.compute_fill_values(df) == {
        "city": "～",
        "home_type": "B",
        "has_spa": 0,
    }


def test_imputation_skips_absent_columns(spark):
    df = create_local_dataframe(
        spark, [(1, None), (None, nan), (4, None)], "year_built int, latitude double"
    )

    assert cleaning.describe_fill_values(df).collect() == [
        ("latitude", "median", None, None, 3),
        ("year_built", "median", 2.5, None, 1),
    ]
    assert (
        cleaning.impute_missing(df, {"year_built": 2.5, "city": "x"}).columns
        == df.columns
    )


def test_scaling_uses_population_stddev_and_maps_constant_column_to_zero(spark):
    df = create_local_dataframe(
        spark, [(value, 0.1) for value in (1.0, 2.0, 3.0, 6.0)], "x double, same double"
    )

    scales = encoding.fit_scales(df, df.columns)

    assert scales == {"x": (4, 3.0, pytest.approx(3.5**0.5)), "same": (4, 0.1, 0.0)}
    assert encoding.standardize(df, scales).collect()[-1] == (
        pytest.approx(3 / 3.5**0.5),
        0.0,
    )


def test_one_hot_encoding_ignores_unseen_and_null_categories(spark):
    train_df = table(
        spark,
        "listings",
        [listing(1, city="b"), listing(2, city=""), listing(3, home_type="b")],
    )
    incoming_rows = [
        listing(1, city="b", home_type="b"),
        listing(2, city="B"),
        listing(3, city="", home_type=None),
    ]

    vocabulary_df = encoding.fit_category_vocabulary(train_df)
    encoded_df = encoding.with_one_hot_indices(
        table(spark, "listings", incoming_rows), vocabulary_df, "uid"
    )

    feature_names = [
        "city_",
        "city_b",
        "city_eastwick",
        "home_type_Single Family",
        "home_type_b",
    ]
    assert collect_by_key(vocabulary_df, "slot", "feature_name") == dict(
        enumerate(feature_names)
    )
    assert collect_by_key(encoded_df, "uid", "hot_slots") == {1: [1, 4], 2: [3], 3: [0]}
