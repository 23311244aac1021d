"""Test report queries on small synthetic datasets against hand-calculated expected values."""

from datetime import date
from math import inf, nan, sqrt

import pytest

from homeband.queries.catalog import QUERIES
from tests.comparing import assert_same_rows, collect_by_key
from tests.samples import (
    HEADER,
    LOW,
    MIDDLE,
    SECOND,
    TOP,
    at,
    entry,
    listing,
    payload,
    record,
    make_request,
    revision,
    write_tables,
)

LABELLED_LISTINGS = [
    listing(1, price_range=LOW),
    listing(2, price_range=TOP, city=None),
    listing(3, price_range="cheap"),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path, tables)
    )


def make_probabilities(confidence):
    return (confidence, 0.0, 0.0, 0.0, 0.0)


def test_column_profile(run):
    rows = [
        listing(1, latitude=nan, city=""),
        listing(2, latitude=inf, city=None),
        listing(3, latitude=None),
    ]

    profile = collect_by_key(run("column_profile", listings=rows), "column_name")

    assert len(profile) == 16
    assert profile["uid"] == ("uid", 1, "bigint", 3, 3, 0)
    assert profile["city"] == ("city", 2, "string", 3, 2, 1)
    assert profile["latitude"] == ("latitude", 5, "double", 3, 1, 2)


def test_preview_listings(run):
    rows = [
        listing(uid, city=None, description=" AS IS ")
        for uid in (9, -4, 70, 3, 8, 12, 5)
    ]

    preview_rows = [
        row.asDict() for row in run("preview_listings", listings=rows).collect()
    ]

    assert preview_rows == [
        listing(uid, city=None, description=" AS IS ") for uid in (-4, 3, 5, 8, 9)
    ]


def test_price_range_distribution(run):
    labels = [TOP] * 11 + [LOW] * 3 + ["cheap", "Cheap", None]

    result_df = run(
        "price_range_distribution",
        listings=[listing(uid, price_range=label) for uid, label in enumerate(labels)],
    )

    expected = [
        (TOP, 11, 68.8, 1, 1),
        (LOW, 3, 18.8, 0, 2),
        ("Cheap", 1, 6.2, 2, 3),
        ("cheap", 1, 6.2, 3, 4),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_geo_points(run):
    rows = [
        listing(1, latitude=10.0, longitude=None, price_range=TOP),
        listing(2, latitude=200.0, longitude=5.0, price_range=None),
        listing(3, latitude=nan, longitude=-inf, price_range=" odd"),
    ]

    expected = [(1, 5.0, 10.0, 1), (2, 5.0, 200.0, -1), (3, 5.0, 105.0, 0)]
    assert_same_rows(run("geo_points", listings=rows).collect(), expected)


def test_geo_price_grid(run):
    rows = [
        listing(1, latitude=0.0, longitude=-0.01, price_range=TOP),
        listing(2, latitude=0.03, longitude=-0.03125, price_range=SECOND),
        listing(3, latitude=90.0, longitude=180.0, price_range=LOW),
        listing(4, latitude=90.5),
        listing(5, latitude=None),
        listing(6, price_range="cheap"),
    ]

    expected = [(0, -1, 2, SECOND, 0.5, 3.5), (2880, 5760, 1, LOW, 1.0, 1.0)]
    assert_same_rows(run("geo_price_grid", listings=rows).collect(), expected)


def test_price_mix_by_segment(run):
    homes = [
        ("a", "Condo", LOW),
        ("a", None, TOP),
        (None, "Condo", TOP),
        ("a", "Condo", LOW),
        ("b", "Condo", None),
    ]
    rows = [
        listing(uid, city=city, home_type=home_type, price_range=band)
        for uid, (city, home_type, band) in enumerate(homes)
    ]

    expected = [
        ("segment", "a", "Condo", 2, [2, 0, 0, 0, 0], 1.0),
        ("segment", "a", None, 1, [0, 0, 0, 0, 1], 5.0),
        ("segment", None, "Condo", 1, [0, 0, 0, 0, 1], 5.0),
        ("city", "a", None, 3, [2, 0, 0, 0, 1], 7 / 3),
        ("city", None, None, 1, [0, 0, 0, 0, 1], 5.0),
        ("all", None, None, 4, [2, 0, 0, 0, 2], 3.0),
    ]
    assert_same_rows(run("price_mix_by_segment", listings=rows).collect(), expected)


def test_missing_after_cleaning(run):
    rows = [
        listing(1, year_built=None, latitude=inf, description=None),
        listing(2, year_built=None, num_of_bedrooms=-1, description=""),
    ]

    result_df = run("missing_after_cleaning", listings=rows)

    expected = [
        ("year_built", 2, 2),
        ("latitude", 1, 0),
        ("description", 1, 1),
        ("property_age", 0, 2),
    ]
    expected += [("bath_bed_ratio", 0, 1), ("total", 4, 6)]
    assert result_df.count() == 21
    assert_same_rows(
        result_df.filter("missing_before + missing_after > 0").collect(), expected
    )


def test_csv_field_quality(run):
    invalid_record = record(2, has_spa="yes", num_of_bedrooms="2.5", city="NA")
    texts = [
        HEADER,
        None,
        record(1, year_built="9999.0"),
        invalid_record,
        invalid_record,
        record(3) + ",extra",
    ]
    rows = [
        {"record_id": index, "file_name": "a.csv", "csv_text": text}
        for index, text in enumerate(texts)
    ]

    result_df = run("csv_field_quality", listing_csv=rows)

    expected = [
        ("a.csv", "city", 3, 2, 0),
        ("a.csv", "has_spa", 3, 0, 2),
        ("a.csv", "num_of_bedrooms", 3, 0, 2),
    ]
    assert result_df.count() == 16
    assert_same_rows(
        result_df.filter("null_fields + unfit_fields > 0").collect(), expected
    )


def test_csv_export_losses(run):
    rows = [
        listing(1, city="", latitude=nan),
        listing(2, city="N/A", description='"Two"\nlines'),
    ]
    rows += [listing(3, city=None)]

    losses = collect_by_key(run("csv_export_losses", listings=rows), "column_name")

    assert (losses.pop("city")[1:], losses.pop("latitude")[1:]) == (
        (2, 2, 0),
        (3, 1, 0),
    )
    assert {row[1:] for row in losses.values()} == {(3, 0, 0)}


def test_unseen_categories(run):
    rows = [listing(1), listing(2, city="unlabelled", price_range=None)]
    feed = [revision(1, 5, 7, city="Eastwick")] * 2 + [
        revision(2, 3, 7, city="Eastwick", home_type="")
    ]
    feed += [revision(3, 9, 8, city="unlabelled"), revision(4, 0, 9, city=None)]

    expected = [
        ("city", "Eastwick", 2, 1, at(3)),
        ("home_type", "", 1, 1, at(3)),
        ("city", "unlabelled", 1, 1, at(9)),
    ]
    assert_same_rows(
        run("unseen_categories", listings=rows, listing_feed=feed).collect(), expected
    )


def test_feature_drift(run):
    rows = [
        listing(1, latitude=10.0),
        listing(2, latitude=14.0),
        listing(3, latitude=nan),
    ]
    feed = [revision(1, 0, 7, latitude=13.0)] * 2 + [revision(2, 167, 7, latitude=17.0)]
    feed += [revision(3, 168, 8, latitude=inf)]

    result_df = run("feature_drift", listings=rows, listing_feed=feed)

    expected = [
        (date(2024, 3, 4), "latitude", 2, 0, 15.0, 1.5),
        (date(2024, 3, 4), "year_built", 2, 0, 1994.0, None),
        (date(2024, 3, 11), "latitude", 1, 1, None, None),
        (date(2024, 3, 11), "year_built", 1, 0, 1994.0, None),
    ]
    assert result_df.count() == 20
    assert_same_rows(
        result_df.filter("feature IN ('latitude', 'year_built')").collect(), expected
    )


def test_missing_request_features(run):
    invalid_payload = payload("latitude", city="7", hasSpa="null", yearBuilt='"null"')
    rows = [
        make_request(1, 1, invalid_payload),
        make_request(1, 1, invalid_payload),
        make_request(2, 2, "[]"),
        make_request(3, 3, payload(latitude="true")),
    ]

    error_counts = collect_by_key(
        run("missing_request_features", score_requests=rows), "feature"
    )

    selected_counts = {
        name: error_counts.pop(name)[1:]
        for name in ("latitude", "city", "hasSpa", "yearBuilt")
    }
    assert selected_counts == {
        "latitude": (2, 0, 0, 2),
        "city": (1, 0, 1, 2),
        "hasSpa": (1, 1, 0, 2),
        "yearBuilt": (1, 0, 1, 2),
    }
    assert [row[1:] for row in error_counts.values()] == [(1, 0, 0, 1)] * 9


def test_batch_outcome_summary(run):
    invalid_year_request = make_request(20, 1, payload(yearBuilt="2025"))
    rows = [
        make_request(10, 1, payload()),
        invalid_year_request,
        invalid_year_request,
        make_request(35, 1, payload(latitude="91")),
        make_request(40, 2, payload()),
    ]

    expected = [
        (1, 3, 1, 2, 1, "Invalid latitude: must be between -90 and 90"),
        (2, 1, 1, 0, None, None),
    ]
    assert_same_rows(
        run("batch_outcome_summary", score_requests=rows).collect(), expected
    )


def test_rule_violation_counts(run):
    rows = [
        listing(1, latitude=nan, year_built=1799, num_of_bathrooms=nan),
        listing(2, latitude=90.0, year_built=None, lot_size_sq_ft=-1.0),
        listing(3, num_of_bedrooms=None, avg_school_rating=10.5),
    ]

    assert sorted(run("rule_violation_counts", listings=rows).collect()) == [
        (1, "latitude", 1, 1, 1),
        (2, "longitude", 0, 0, 0),
        (3, "year_built", 2, 1, 1),
        (4, "num_of_bedrooms", 0, 0, 0),
        (5, "num_of_bathrooms", 0, 0, 0),
        (6, "lot_size_sq_ft", 1, 0, 0),
        (7, "avg_school_rating", 1, 0, 1),
    ]


def test_confusion_matrix(run):
    log = [
        entry(1, "a", 1, LOW),
        entry(1, "a", 1, LOW),
        entry(2, "a", 1, LOW),
        entry(3, "a", 2, SECOND),
    ]
    log += [
        entry(4, "a", 3, LOW),
        entry(5, "b", None, LOW),
        entry(6, "b", 1, LOW, error=""),
    ]

    result_df = run("confusion_matrix", listings=LABELLED_LISTINGS, prediction_log=log)

    assert result_df.count() == 25
    assert sorted(result_df.filter("entries > 0").collect()) == [
        ("a", LOW, LOW, 0, 0, 2),
        ("a", TOP, SECOND, 4, 1, 1),
    ]


def test_scoring_error_counts(run):
    log = [entry(1, "a", 99, None, hours=4, error="Timeout")] * 2 + [
        entry(2, "a", None, None, error="Timeout")
    ]
    log += [
        entry(3, "a", 1, None, hours=1, error=""),
        entry(4, "a", 1, LOW),
        entry(5, "b", 1, LOW),
    ]

    expected = [
        ("a", "Timeout", 2, 1, 0.5, at(0), at(4)),
        ("a", "", 1, 1, 0.25, at(1), at(1)),
    ]
    assert_same_rows(
        run(
            "scoring_error_counts", listings=LABELLED_LISTINGS, prediction_log=log
        ).collect(),
        expected,
    )


def test_confidence_calibration(run):
    log = [entry(1, "a", 1, LOW, make_probabilities(1.0))] * 2 + [
        entry(2, "a", 1, TOP, make_probabilities(0.9)),
        entry(3, "a", 2, TOP, make_probabilities(0.5)),
    ]
    log += [
        entry(4, "a", 2, TOP, make_probabilities(0.25)),
        entry(5, "a", 2, TOP, None),
        entry(6, "a", 2, TOP, make_probabilities(1.5)),
    ]

    expected = [
        ("a", 9, 2, 0.95, 0.5, 0.5, 0.5),
        ("a", 5, 1, 0.5, 1.0, 0.75, 2 / 3),
        ("a", 2, 1, 0.25, 1.0, 1.0, 0.75),
    ]
    assert_same_rows(
        run(
            "confidence_calibration", listings=LABELLED_LISTINGS, prediction_log=log
        ).collect(),
        expected,
    )


def test_accuracy_by_city(run):
    log = [entry(1, "a", 1, LOW)] * 2 + [
        entry(2, "a", 1, SECOND),
        entry(3, "a", 1, MIDDLE),
        entry(4, "a", 2, LOW),
    ]

    expected = [
        ("a", "eastwick", 3, 1, 1 / 3, 2 / 3, 1.0),
        ("a", None, 1, 1, 0.0, 0.0, -4.0),
    ]
    assert_same_rows(
        run(
            "accuracy_by_city", listings=LABELLED_LISTINGS, prediction_log=log
        ).collect(),
        expected,
    )


def test_compare_model_versions(run):
    log = [
        entry(1, "a", 1, LOW),
        entry(2, "a", 1, TOP),
        entry(3, "a", 2, TOP, hours=1),
        entry(4, "a", 2, LOW),
    ]
    log += [entry(5, "b", 1, LOW)] * 2 + [
        entry(6, "b", 2, TOP),
        entry(7, "C", 1, TOP),
        entry(8, "d", 3, LOW),
    ]

    expected = [
        ("a", "b", 2, 1, 1, 0, 1, 0, 0.5),
        ("C", "a", 1, 1, 0, 0, 0, 1, 0.0),
        ("C", "b", 1, 0, 0, 0, 1, 0, 1.0),
    ]
    assert_same_rows(
        run(
            "compare_model_versions", listings=LABELLED_LISTINGS, prediction_log=log
        ).collect(),
        expected,
    )


def test_confident_mistakes(run):
    rows = [listing(uid, price_range=LOW) for uid in range(14)]
    log = [entry(uid, "a", uid, TOP, make_probabilities(0.5)) for uid in range(12)]
    log += [entry(20, "a", 11, SECOND, make_probabilities(0.75))] * 2
    log += [
        entry(21, "a", 12, LOW, make_probabilities(1.0)),
        entry(22, "a", 13, TOP, None),
    ]

    expected = [("a", LOW, 1, 20, 11, SECOND, 0.75)] + [
        ("a", LOW, uid + 2, uid, uid, TOP, 0.5) for uid in range(9)
    ]
    assert (
        sorted(run("confident_mistakes", listings=rows, prediction_log=log).collect())
        == expected
    )


TEXT_EXAMPLE_TABLES = {
    "listings": [
        listing(1, description="Pools, the POOL and a high-end deck", price_range=TOP),
        listing(2, description="deck", price_range=LOW),
        listing(3, description=None, price_range=LOW),
        listing(4, description="pool", price_range=None),
    ],
    "stop_words": [{"word": word} for word in ("the", "and", "the", "high", "end")],
    "lemma_forms": [{"word": "pools", "lemma": "pool"}],
}


def test_keyword_prevalence(run):
    result_df = run("keyword_prevalence", **TEXT_EXAMPLE_TABLES)

    expected = [
        ("pool", TOP, "amenity", 1, 1.0, 3.0),
        ("pool", LOW, "amenity", 0, 0.0, 0.0),
        ("deck", TOP, "amenity", 1, 1.0, 1.5),
        ("deck", LOW, "amenity", 1, 0.5, 0.75),
        ("high-end", TOP, "luxury", 0, 0.0, None),
        ("high-end", LOW, "luxury", 0, 0.0, None),
    ]
    assert result_df.count() == 56
    assert_same_rows(
        result_df.filter("keyword IN ('pool', 'deck', 'high-end')").collect(), expected
    )


def test_lemma_price_correlation(run):
    deck_correlation = (6 / 3 - 2 / 3 * 7 / 3) / sqrt(2 / 9 * 32 / 9)

    expected = [("pool", 1, 2, 5.0, 1.0), ("deck", 2, 2, 3.0, deck_correlation)]
    assert_same_rows(
        run("lemma_price_correlation", **TEXT_EXAMPLE_TABLES).collect(), expected
    )
