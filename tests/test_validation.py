import json
import random
from math import inf, nan

import pytest

from homeband.functions.json_values import parse_strict_object
from homeband.operators.enrichment import REPLY_SCORES, with_reply_scores
from homeband.operators.requests import (
    parse_and_validate_requests,
    parse_payloads,
    validate_requests,
)
from homeband.operators.validation import with_validation_error
from homeband.schema import MISSING_FEATURES, REQUIRED_FEATURES, MissingColumnsError
from homeband.session import create_local_dataframe
from tests.comparing import is_jit_compilable, collect_by_key, get_executed_plan
from tests.samples import (
    INVALID_JSON_OBJECTS,
    listing,
    payload,
    reply,
    make_request,
    table,
    write_table,
)

LATITUDE_ERROR = "Invalid latitude: must be between -90 and 90"
YEAR_BUILT_ERROR = "Invalid yearBuilt: must be between 1800 and 2024"
BEDROOMS_ERROR = "Invalid numOfBedrooms: must be non-negative"


def is_single_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except (TypeError, ValueError):
        return False


def test_strict_parser_matches_python_json_on_fuzzed_input(spark):
    rng = random.Random(5)
    valid_json = '{"a": -1.5e2, "b": [true, {"c": "x\\n"}], "d": null}'
    fragments = [
        *"{}[]\",:\\ \n\t\f'.e0",
        "NaN",
        "Infinity",
        "/**/",
        '"body"',
        "﻿",
        "{}",
        "",
    ]
    fragments += [
        '],"body":',
        ',"seal":"',
        '{"list":[',
        "}}",
        '"null"',
        "null",
        valid_json,
    ]
    texts = [
        *INVALID_JSON_OBJECTS,
        '{"a": NaN}',
        '{"b": Infinity}',
        '{"a": 1,}',
        '{"a": "\n"}',
        '{"a": 1, "a": 2}',
    ]
    texts += [valid_json[:length] for length in range(len(valid_json) + 1)]
    texts += [
        valid_json + "".join(rng.choices(fragments, k=rng.randrange(1, 5)))
        for _ in range(1000)
    ]
    for _ in range(3000):
        offset = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:offset]
            + rng.choice(fragments)
            + valid_json[offset + rng.randrange(2) :]
        )

    texts_df = create_local_dataframe(
        spark, enumerate(texts), "number int, text string"
    )
    accepted = collect_by_key(
        texts_df.withColumn("ok", parse_strict_object("text", ["a", "d"]).isNotNull()),
        "number",
        "ok",
    )

    assert [
        text
        for index, text in enumerate(texts)
        if accepted[index] != is_single_json_object(text)
    ] == []


def test_reports_first_validation_error_per_request(spark):
    expected = {
        payload(): None,
        payload(
            latitude="-90",
            longitude="180.0",
            yearBuilt="1800",
            numOfBedrooms="false",
            garageSpaces='"x"',
        ): None,
        payload(city="null", note='{"k": 1, "k": 2}'): None,
        payload(
            "hasSpa", "city", latitude="999"
        ): "Missing required features: ['city', 'hasSpa']",
        payload()[:-1]: f"Missing required features: {list(REQUIRED_FEATURES)}",
        payload(latitude="null", yearBuilt="1"): LATITUDE_ERROR,
        payload(latitude='"3"'): LATITUDE_ERROR,
        payload(latitude="1e999"): LATITUDE_ERROR,
        payload(yearBuilt="2010.0"): YEAR_BUILT_ERROR,
        payload(yearBuilt="2025", numOfBedrooms="-1"): YEAR_BUILT_ERROR,
        payload(numOfBedrooms="null"): BEDROOMS_ERROR,
        payload(
            avgSchoolRating="10.01"
        ): "Invalid avgSchoolRating: must be between 0 and 10",
    }
    requests_df = table(
        spark,
        "score_requests",
        [make_request(7 * index, 1, text) for index, text in enumerate(expected)] * 2,
    )

    validated_df = (
        validate_requests(requests_df)
        .orderBy("request_id")
        .select("property_index", "valid", "error")
    )

    assert validated_df.collect() == [
        (index, error is None, error) for index, error in enumerate(expected.values())
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    text = payload(
        city=r'" Aé"',
        homeType="4",
        hasSpa="true",
        garageSpaces='"3"',
        numOfBedrooms="[1]",
    )

    row = parse_payloads(
        table(spark, "score_requests", [make_request(1, 1, text)])
    ).first()

    assert (row.parsed, row.city, row.has_spa, row.year_built) == (
        True,
        " Aé",
        1.0,
        1994.0,
    )
    assert (row.home_type, row.garage_spaces, row.num_of_bedrooms) == (None, None, None)


def test_json_injection_is_rejected_and_duplicate_nested_key_affects_one_field(spark):
    # Adversarial replies and payloads crafted to trick the parser.
    replies = [
        '{"appeal":1}],"body":{"appeal":9}} and prose',
        '{"sentiment":0.5,"appeal":{"k":1,"k":2}}',
        "{null:1}",
    ]
    payloads = [
        f'],"body":{payload()}}}',
        payload(garageSpaces='[{"k":1,"k":2}]', lotSizeSqFt="1e999"),
    ]

    scored_df = with_reply_scores(
        table(spark, "enrichment_replies", [reply(1, 1, text) for text in replies])
    )
    parsed_df = parse_payloads(
        table(spark, "score_requests", [make_request(1, 1, text) for text in payloads])
    )

    rejected_row = (False, None, None, None)
    assert scored_df.select("usable", *REPLY_SCORES).collect() == [
        rejected_row,
        (True, 0.5, 0, None),
        rejected_row,
    ]
    inputs_df = parsed_df.select(
        "parsed", "garage_spaces", "year_built", "lot_size_sq_ft"
    )
    assert inputs_df.collect() == [rejected_row, (True, None, 1994, inf)]


def test_payloads_are_parsed_once(spark, tmp_path):
    requests_path = write_table(
        tmp_path / "requests.parquet", "score_requests", [make_request(1, 1, payload())]
    )

    assert (
        get_executed_plan(
            parse_and_validate_requests(spark.read.parquet(requests_path))
        ).count('{"list":[')
        == 1
    )


def test_raises_on_missing_required_columns(spark):
    with pytest.raises(
        MissingColumnsError,
        match=r"Missing required features: \['homeType', 'hasSpa'\]",
    ):
        with_validation_error(
            table(spark, "listings", [listing(1)]).drop("has_spa", "home_type")
        )


def test_request_validation_is_jit_compilable(spark, tmp_path):
    rows = [make_request(1, 1, payload()), make_request(2, 1, "{}")]
    requests_path = write_table(tmp_path / "requests.parquet", "score_requests", rows)

    validated_df = parse_and_validate_requests(spark.read.parquet(requests_path))

    assert is_jit_compilable(validated_df)
    assert collect_by_key(validated_df, "request_id", "error") == {
        1: None,
        2: f"{MISSING_FEATURES}{list(REQUIRED_FEATURES)}",
    }
