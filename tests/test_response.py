import numpy as np
import pytest

from homeband.models import totals
from homeband.models.forest import ForestSetting
from homeband.models.price_model import PriceModel
from homeband.models.response import PERCENTILES, response_curves
from homeband.operators.cleaning import (
    stage_training_rows,
    with_derived_features,
    with_model_values,
)
from homeband.plans.score import explain_model
from homeband.schema import BANDS
from homeband.sources.tables import load
from tests.comparing import collect_by_key, get_executed_plan
from tests.samples import listing, table

SAMPLE_LISTINGS = [
    listing(
        uid,
        num_of_bathrooms=float(baths),
        num_of_bedrooms=uid % 3,
        price_range=BANDS[min(max(baths, 0), 4)],
    )
    for uid, baths in enumerate([-2, 1, 1, 1, 1, 1, 2, 3, 4, 4, 90])
]


@pytest.fixture(scope="module")
def rows(spark):
    return stage_training_rows(table(spark, "listings", SAMPLE_LISTINGS))


@pytest.fixture(scope="module")
def model(rows):
    return PriceModel.fit(rows, ForestSetting(trees=5, max_depth=3))


def test_curve_points_match_mean_predictions_with_feature_overridden(
    spark, model, rows
):
    curve_df = response_curves(model, rows, ["num_of_bathrooms"])

    points = collect_by_key(curve_df, "percentile")

    actual = [
        (points[percentile].input_value, points[percentile].scored)
        for percentile in PERCENTILES
    ]
    assert actual == [(-2.0, 7), (1.0, 11), (1.0, 11), (4.0, 11), (90.0, 11)]
    assert points[25][2:] == points[50][2:]
    for point in points.values():
        baths = point.input_value
        modified_rows = [
            row | {"num_of_bathrooms": baths}
            for row in SAMPLE_LISTINGS
            if baths + row["num_of_bedrooms"] + 1
        ]
        scored_df = model.predict(
            with_derived_features(
                with_model_values(table(spark, "listings", modified_rows))
            )
        )
        means = np.mean(
            list(collect_by_key(scored_df, "uid", "probabilities").values()), axis=0
        )
        assert point.mean_probabilities == pytest.approx(means)
        assert point.expected_code == pytest.approx(means @ [1, 2, 3, 4, 5])
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in get_executed_plan(curve_df)
    ]


def test_curve_point_is_retained_when_no_rows_can_be_scored(model, rows):
    invalid_df = rows.withColumn("num_of_bedrooms", rows.num_of_bedrooms - 1)

    (point,) = response_curves(model, invalid_df, ["num_of_bedrooms"], [5]).collect()

    assert tuple(point) == ("num_of_bedrooms", 5, -1.0, 0, None, None)


def test_empty_input_returns_no_curves(model, rows):
    assert response_curves(model, rows.limit(0)).collect() == []


def test_response_curves_do_not_call_predict(model, rows, monkeypatch):
    monkeypatch.setattr(
        PriceModel,
        "predict",
        lambda *args: pytest.fail("Every copy was predicted by itself."),
    )

    assert {
        point.scored for point in response_curves(model, rows, ["latitude"]).collect()
    } == {len(SAMPLE_LISTINGS)}


def test_trees_with_empty_bootstrap_samples_are_ignored(rows):
    single_row_df = rows.filter("uid = 6")

    (point,) = response_curves(
        PriceModel.fit(single_row_df, ForestSetting(trees=12)),
        single_row_df,
        ["latitude"],
        [50],
    ).collect()

    assert point.mean_probabilities == [0, 0, 1, 0, 0]
