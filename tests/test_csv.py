import csv
import io
import random

import pytest
from pyspark.errors import StreamingQueryException

from homeband.functions.csv_fields import NULL_TOKENS, cast_fields
from homeband.operators.csv_records import split_records
from homeband.plans.ingest import export_csv, ingest_csv
from homeband.schema import LISTING_COLUMNS, MissingColumnsError
from homeband.session import create_local_dataframe
from homeband.sources.csv_files import read_csv_stream
from homeband.sources.files import MissingInputError
from homeband.sources.listings import read_listings
from homeband.streaming.listings import CsvIngest
from tests.comparing import collect_by_key
from tests.samples import HEADER, listing, record, table, write_table

TYPE_PARSING_CASES = {
    "int": {
        **{
            "4": 4,
            "+4": 4,
            "-4": -4,
            "4.0": 4,
            "4.": 4,
            "40e-1": 4,
            "007": 7,
            "-0.0": 0,
            "0e999": 0,
        },
        **{"2147483647": 2**31 - 1, "-2147483648.0": -(2**31)},
        **dict.fromkeys(
            [
                "2147483648",
                "2.5",
                "1e-400",
                "1e400",
                "1,000",
                " 4",
                "4\n",
                "0x10",
                "4L",
                "four",
                "٤",
                ".",
            ]
        ),
    },
    "bigint": {
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
    },
    "double": {
        "1.5": 1.5,
        "-.5e1": -5.0,
        "3": 3.0,
        **dict.fromkeys(["inf", "Infinity", "1e999", "1.5d", "e5"]),
    },
    "boolean": {
        "true": True,
        "FALSE": False,
        "1": True,
        "0": False,
        **dict.fromkeys(["yes", "t", "1.0", " true"]),
    },
}


@pytest.mark.parametrize("data_type", TYPE_PARSING_CASES)
def test_cast_fields_parses_valid_values_and_nulls_invalid_ones(spark, data_type):
    expected = TYPE_PARSING_CASES[data_type]

    (values,) = (
        create_local_dataframe(spark, [[list(expected)]], "texts array<string>")
        .select(cast_fields("texts", data_type))
        .first()
    )

    assert dict(zip(expected, values)) == expected


def test_split_records_round_trips_python_csv_writer_output(spark):
    rng = random.Random(3)
    fragments = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r\n",
        " ",
        "a",
        "é",
        "\U0001f600",
        "$1",
        "NA",
        "\x00",
    ]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in LISTING_COLUMNS]
        for _ in range(300)
    ]
    rows.append(['say "hi", ' * 20_000] * len(LISTING_COLUMNS))

    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    records = [
        {"record_id": record_id, "csv_text": to_csv_record(fields)}
        for record_id, fields in enumerate(rows)
    ]
    parsed = collect_by_key(
        split_records(table(spark, "listing_csv", records)), "record_id"
    )

    for record_id, fields in enumerate(rows):
        assert not parsed[record_id].malformed
        assert [parsed[record_id][column] for column in LISTING_COLUMNS] == [
            None if f in NULL_TOKENS else f for f in fields
        ]


BAD_RECORDS = {
    record(3) + ",one too many": "malformed",
    record("x", has_spa="yes"): "bad_uid",
    record(5, num_of_bedrooms="2.5"): "bad_value",
    record(6, description='"never closed'): "malformed",
}
RECORDS = [
    HEADER,
    record(1, description='"Two\nlines, ""quoted"" \\"'),
    "",
    "2,shortville",
    *BAD_RECORDS,
]


@pytest.mark.parametrize("form", ["files", "records"])
def test_ingest_loads_valid_records_and_quarantines_invalid_ones(spark, tmp_path, form):
    if form == "files":
        source = tmp_path / "export.csv"
        source.write_text("\n".join(RECORDS) + "\n")
    else:
        rows = [
            {"record_id": record_id, "file_name": "export.csv", "csv_text": text}
            for record_id, text in enumerate(RECORDS)
        ]
        source = write_table(tmp_path / "records.parquet", "listing_csv", rows)

    output_tables = ingest_csv(spark, str(source), str(tmp_path / "out"))

    listings_by_uid = collect_by_key(
        read_listings(spark, str(tmp_path / "out/listings")), "uid"
    )
    assert {uid: row.asDict() for uid, row in listings_by_uid.items()} == {
        1: listing(1, description='Two\nlines, "quoted" \\'),
        2: dict.fromkeys(LISTING_COLUMNS) | {"uid": 2, "city": "shortville"},
    }
    assert (
        collect_by_key(output_tables["quarantine"], "csv_text", "problem")
        == BAD_RECORDS
    )
    assert {row.file_name for row in output_tables["quarantine"].collect()} == {
        "export.csv"
    }


def test_stream_ingests_new_files_incrementally(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = CsvIngest(spark, str(tmp_path / "out"))

    for file_name, records in (
        ("first.csv", RECORDS),
        ("second.csv", [HEADER, record(9)]),
    ):
        (tmp_path / "inbox" / file_name).write_text("\n".join(records) + "\n")
        counts_df = job.catch_up(read_csv_stream(spark, str(tmp_path / "inbox")))

    assert sorted(counts_df.collect()) == [
        ("first.csv", 7, 1, 2, 2, 1, 1),
        ("second.csv", 2, 1, 1, 0, 0, 0),
    ]
    assert collect_by_key(job.listings(), "uid", "description") == {
        1: 'Two\nlines, "quoted" \\',
        2: None,
        9: "A bright home.",
    }
    assert collect_by_key(job.quarantine(), "csv_text", "problem") == BAD_RECORDS


def load_batch_and_stream(spark, tmp_path, lines):
    """Ingest one file with the batch and streaming jobs and return a (listings, quarantine) pair for each."""
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/export.csv").write_text("\n".join(lines) + "\n")
    batch_tables = ingest_csv(spark, str(tmp_path / "inbox"), str(tmp_path / "batch"))
    job = CsvIngest(spark, str(tmp_path / "stream"))
    job.catch_up(read_csv_stream(spark, str(tmp_path / "inbox")))
    return [
        (batch_tables["listings"], batch_tables["quarantine"]),
        (job.listings(), job.quarantine()),
    ]


@pytest.mark.parametrize(
    "later", ["plain", '"Big, bright"', '"Two\n\nlines, ""quoted"""']
)
def test_unclosed_quote_quarantines_only_the_affected_record(spark, tmp_path, later):
    malformed_record = record(0, description='"never closed')
    valid_records = [
        record(uid, description=later if uid % 7 == 0 else "plain")
        for uid in range(1, 12_000)
    ]

    for listings_df, quarantine_df in load_batch_and_stream(
        spark,
        tmp_path,
        [HEADER, valid_records[0], malformed_record, *valid_records[1:]],
    ):
        assert collect_by_key(listings_df, "uid", "record_id") == {
            uid: uid + (uid > 1) for uid in range(1, 12_000)
        }
        assert quarantine_df.collect() == [
            (2, "export.csv", "malformed", malformed_record)
        ]


def test_batch_and_stream_handle_reordered_columns(spark, tmp_path):
    lines = [",".join(line.split(",")[::-1]) for line in (HEADER, record(1))]

    for listings_df, quarantine_df in load_batch_and_stream(spark, tmp_path, lines):
        assert [
            row.asDict() for row in listings_df.select(*LISTING_COLUMNS).collect()
        ] == [listing(1)]
        assert quarantine_df.isEmpty()


def test_stream_fails_on_missing_columns_and_reports_file_name(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/narrow.csv").write_text("uid,city\n1,eastwick\n")

    with pytest.raises(
        StreamingQueryException, match="narrow.csv lacks .'description'"
    ):
        CsvIngest(spark, str(tmp_path / "out")).catch_up(
            read_csv_stream(spark, str(tmp_path / "inbox"))
        )


def test_rerun_overwrites_listings_and_quarantine(spark, tmp_path):
    source = tmp_path / "export.csv"
    output_dir = str(tmp_path / "out")
    source.write_text("\n".join(RECORDS))
    ingest_csv(spark, str(source), output_dir)
    source.write_text("\r\n".join([HEADER, record(9), ""]))

    output_tables = ingest_csv(spark, str(source), output_dir)

    assert [
        row.asDict() for row in read_listings(spark, f"{output_dir}/listings").collect()
    ] == [listing(9)]
    assert output_tables["quarantine"].isEmpty()


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    source = tmp_path / "few.csv"
    source.write_text("﻿yearBuilt,agent.name,uid\n1999.0,somebody,4\n")

    assert read_listings(spark, str(source)).first().asDict() == {
        "uid": 4,
        "year_built": 1999,
    }
    with pytest.raises(MissingColumnsError, match="'city', 'description', 'homeType'"):
        ingest_csv(spark, str(source), str(tmp_path / "out"))


def test_export_preserves_quotes_line_breaks_and_whitespace(spark, tmp_path):
    texts = [
        '"',
        'a "b", c',
        "one\ntwo",
        "one\r\ntwo\r",
        "  padded\t",
        "ends in \\",
        '\\"',
        "#1 home",
        "x" * 100_000,
    ]
    rows = [listing(uid, description=text) for uid, text in enumerate(texts)]

    export_csv(
        spark,
        write_table(tmp_path / "listings.parquet", "listings", rows),
        str(tmp_path / "out"),
    )

    reloaded_df = read_listings(spark, str(tmp_path / "out/listings_csv")).orderBy(
        "uid"
    )
    assert [row.asDict() for row in reloaded_df.collect()] == rows


def test_missing_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="Input not found: .*nothing.csv"):
        ingest_csv(spark, str(tmp_path / "nothing.csv"), str(tmp_path / "out"))
