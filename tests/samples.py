"""Sample rows and builders for tests. All data, including malformed text and service responses, is synthetic."""

import json
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from homeband.schema import (
    BANDS,
    INPUT_COLUMNS,
    LISTING_COLUMNS,
    SOURCE_NAMES,
    TABLE_SCHEMAS,
)

LOW, SECOND, MIDDLE, FOURTH, TOP = BANDS

DEFAULT_LISTING = {
    "city": "eastwick",
    "description": "A bright home.",
    "home_type": "Single Family",
    "latitude": 41.5,
    "longitude": -71.25,
    "garage_spaces": 1,
    "has_spa": False,
    "year_built": 1994,
    "num_of_patio_and_porch_features": 0,
    "lot_size_sq_ft": 6500.0,
    "avg_school_rating": 6.5,
    "median_students_per_teacher": 14,
    "num_of_bathrooms": 2.5,
    "num_of_bedrooms": 3,
    "price_range": MIDDLE,
}

HEADER = ",".join(SOURCE_NAMES.values())

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def at(hours):
    """Return the timestamp ``hours`` after 00:00 on Monday, 2024-03-04."""
    return datetime(2024, 3, 4) + timedelta(hours=hours)


def listing(uid, **changes):
    return {"uid": uid, **DEFAULT_LISTING, **changes}


def revision(feed_id, hours, uid, **changes):
    return {"feed_id": feed_id, "sent_at": at(hours), **listing(uid, **changes)}


def make_inputs(**changes):
    """Return the default listing's inputs keyed by source column name, with ``changes`` applied."""
    return {
        SOURCE_NAMES[column]: DEFAULT_LISTING[column] for column in INPUT_COLUMNS
    } | changes


def payload(*omitted_keys, **raw_values):
    """Serialize the default listing's inputs as JSON, dropping ``omitted_keys`` and inserting ``raw_values`` verbatim."""
    fields = {
        key: json.dumps(value)
        for key, value in make_inputs().items()
        if key not in omitted_keys
    } | raw_values
    return "{" + ", ".join(f'"{key}": {value}' for key, value in fields.items()) + "}"


def record(uid, **raw_values):
    """Serialize the default listing as a CSV record, inserting ``raw_values`` verbatim."""
    return ",".join(
        str(listing(uid, **raw_values)[column]) for column in LISTING_COLUMNS
    )


def entry(
    log_id,
    model_version,
    uid,
    predicted,
    probabilities=(0.1, 0.1, 0.5, 0.2, 0.1),
    hours=0,
    error=None,
):
    return {
        "log_id": log_id,
        "model_version": model_version,
        "uid": uid,
        "scored_at": at(hours),
        "error_message": error,
        "predicted": predicted,
        "probabilities": probabilities,
    }


def make_request(request_id, batch_id, text, hours=0):
    return {
        "request_id": request_id,
        "batch_id": batch_id,
        "sent_at": at(hours),
        "payload": text,
    }


def reply(call_id, uid, text, hours=0):
    return {"call_id": call_id, "uid": uid, "called_at": at(hours), "reply": text}


def make_arrow_table(table_name, rows):
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _ARROW_TYPES[data_type] for column, data_type in columns}),
    )


def table(spark, table_name, rows):
    """Create a DataFrame from dicts using the schema of ``table_name``. Missing keys become null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows),
        spark.createDataFrame([], TABLE_SCHEMAS[table_name]).schema,
    )


def write_table(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_tables(output_dir, rows_by_table):
    for table_name in TABLE_SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


INVALID_JSON_OBJECTS = [
    None,
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"appeal": 1}]',
    '{"appeal": 1',
    "{'appeal': 1}",
    "{appeal: 1}",
    '{"appeal": 01}',
    '{"appeal": 1} thanks',
    '{"appeal": 1}{"appeal": 2}',
    '{"appeal": 1}}',
    '{"appeal": 1}, {"appeal": 2}',
    '{"appeal": 1}], "body": [1',
    '{"appeal": [1',
    '{"appeal": 1}, "more": 5',
    'Sure: {"appeal": 1}',
    '```json\n{"appeal": 1}\n```',
    "__import__('os').getcwd()",
]

_PAYLOADS = [
    payload(),
    f" \n{payload()}\t",
    payload("city", "hasSpa"),
    payload("latitude", Latitude="1"),
    payload("yearBuilt", extra='{"yearBuilt": 2000}'),
    payload(
        latitude="90",
        longitude="-180",
        yearBuilt="2024",
        avgSchoolRating="0",
        numOfBedrooms="0",
    ),
    payload(latitude="90.0001", longitude="181"),
    payload(longitude='"3"'),
    payload(yearBuilt="2010.0"),
    payload(yearBuilt="2e3"),
    payload(yearBuilt="true"),
    payload(yearBuilt="1799"),
    payload(numOfBedrooms="null"),
    payload(numOfBathrooms="[2]"),
    payload(lotSizeSqFt="-1e-3"),
    payload(avgSchoolRating="{}"),
    payload(latitude="true", hasSpa="1", garageSpaces='"2"'),
    payload(city="7", homeType="null"),
    payload(city=r'" Café \"x\"\n"', lotSizeSqFt="123456789012345678901234567890"),
    *INVALID_JSON_OBJECTS,
]

_RECORDS = [
    HEADER,
    None,
    "",
    record(1),
    record(1),
    record(2, description='"Line one\nline ""two"", \\ three"', city=" padded "),
    record(
        "3.0", garage_spaces="4.0", year_built="2e3", has_spa="TRUE", latitude="-.5e1"
    ),
    record(
        4,
        city="NA",
        description='""',
        latitude='"NaN"',
        has_spa="None",
        num_of_bedrooms="#N/A",
    ),
    "5,shortville",
    record(6) + ",extra",
    record(7, description='"never closed'),
    record("seven"),
    record(""),
    record(8, num_of_bedrooms="2.5"),
    record(9, lot_size_sq_ft='"12,500"', has_spa="yes"),
    record(10, garage_spaces=" 2"),
    record(11, year_built="2147483648"),
    record(9223372036854775807),
    record(9223372036854775808),
    record(12, latitude="inf"),
]

EDGE_CASE_TABLES = {
    "listings": [
        listing(
            1,
            description="Stunning POOLS, pools & a high-end spa!! You cannot miss it.",
            price_range=TOP,
        ),
        listing(
            2,
            description="Not very bright; never damp. Very very bright",
            city="Eastwick",
            price_range=LOW,
        ),
        listing(3, description="Café café 庭園付き \U0001f600x_1 ½bath", city=""),
        listing(
            4,
            description="",
            latitude=nan,
            longitude=inf,
            lot_size_sq_ft=-inf,
            price_range=SECOND,
        ),
        listing(5, description=None, num_of_bedrooms=-1, price_range=FOURTH),
        listing(
            6,
            description='"Quoted"\r\nand \\ gonna',
            num_of_bedrooms=0,
            num_of_bathrooms=-1.0,
        ),
        listing(
            7,
            description="garden views " * 3000 + "deck",
            city=None,
            has_spa=True,
            year_built=9999,
        ),
        listing(
            8,
            description="N/A",
            home_type=" Condo",
            latitude=-90.0,
            longitude=180.0,
            price_range=LOW,
        ),
        listing(
            9, city="\U0001f3e0", has_spa=None, avg_school_rating=10.5, price_range=TOP
        ),
        listing(10, city="～", latitude=-0.01, lot_size_sq_ft=1e12, price_range=LOW),
        listing(11, price_range="650000+ ", num_of_bathrooms=nan),
        listing(-12, price_range=""),
        {"uid": 2**63 - 1},
    ],
    "listing_feed": [
        revision(1, 5, 1, description="New deck"),
        revision(1, 5, 1, description="New deck"),
        revision(2, 5, 1, description=None, latitude=nan),
        revision(3, 1, 1, description="Late and older"),
        revision(4, -1, 20, city="newtown", home_type="Yurt", num_of_bedrooms=-1),
        revision(5, 167, 21, city="newtown", lot_size_sq_ft=inf, year_built=2030),
        revision(6, 168, 21, city="EASTWICK", home_type=None, has_spa=None),
        {"feed_id": 7, "sent_at": at(400), "uid": 22},
        {"feed_id": 7, "sent_at": at(400), "uid": 22},
    ],
    "listing_csv": [
        {
            "record_id": record_id,
            "file_name": "headers.csv" if record_id < 3 else f"{record_id % 2}.csv",
            "csv_text": text,
        }
        for record_id, text in enumerate(_RECORDS)
    ],
    "score_requests": [
        *(
            make_request((-2) ** index, index % 3, text, index / 4)
            for index, text in enumerate(_PAYLOADS)
        ),
        make_request(5, 7, payload()),
        make_request(5, 7, payload()),
    ],
    "prediction_log": [
        entry(1, "a", 1, TOP, [0.0, 0.0, 0.0, 0.0, 1.0]),
        entry(1, "a", 1, TOP, [0.0, 0.0, 0.0, 0.0, 1.0]),
        entry(2, "a", 1, LOW, [0.3, 0.3, 0.2, 0.1, 0.1]),
        entry(3, "a", 1, SECOND, hours=-30),
        entry(4, "a", 2, LOW, None, hours=24),
        entry(5, "a", 3, LOW, [nan, inf, None, 0.4, -inf], hours=200),
        entry(6, "a", None, LOW),
        entry(7, "a", 99, LOW, []),
        entry(8, "a", 11, LOW, [nan, -inf]),
        entry(9, "a", 2, "cheap"),
        entry(10, "b", 1, TOP, [1.5]),
        entry(11, "b", 2, MIDDLE),
        entry(12, "b", 8, MIDDLE),
        entry(13, "b", 2, LOW, hours=48, error=""),
        entry(14, "B", None, None, None, error="Timed out\n"),
        entry(15, "B", 3, None, None, hours=2, error="Timed out\n"),
        entry(16, "c", 9, LOW),
    ],
    "enrichment_replies": [
        reply(1, 1, '{"sentiment": 0.5, "luxury_score": 9, "appeal": 8}'),
        reply(2, 1, ' {"sentiment": -2e0, "Appeal": 8}\n'),
        reply(3, 1, None, hours=5),
        reply(4, 2, "{}"),
        reply(5, 3, '{"sentiment": "0.5", "luxury_score": true, "appeal": null}'),
        reply(6, 8, '{"scores": {"appeal": 3}, "luxury_score": 7.5, "sentiment": [1]}'),
        reply(7, 99, '{"appeal": 1}'),
        *(
            reply(10 + index, 4, text, index)
            for index, text in enumerate(INVALID_JSON_OBJECTS)
        ),
    ],
    "stop_words": [
        {"word": word} for word in ("and", "you", "you", "not", "don't", "very")
    ],
    "lemma_forms": [
        {"word": "pools", "lemma": "pool"},
        {"word": "views", "lemma": "view"},
        {"word": "miss", "lemma": "pools"},
        {"word": "gon", "lemma": "go"},
        {"word": "home", "lemma": "and"},
        {"word": "you", "lemma": "spa"},
    ],
    "polarity_words": [
        {"word": "bright", "polarity": 0.8},
        {"word": "damp", "polarity": -0.6},
        {"word": "home", "polarity": 0.0},
        {"word": "high-end", "polarity": 1.0},
        {"word": "stunning", "polarity": nan},
        {"word": "very", "intensity": 1.5},
    ],
}
