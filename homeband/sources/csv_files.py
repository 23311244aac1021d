"""Readers for listings in CSV files.

Fields may span lines, so each file is streamed by a single task. Split large exports into multiple files.
A record with an unescaped or unclosed quote ends at the line break, so it cannot corrupt subsequent records.
"""

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from homeband.functions.csv_fields import extract_raw_records
from homeband.operators.csv_records import split_records, cast_records
from homeband.schema import (
    LISTING_COLUMNS,
    SOURCE_NAMES,
    MissingColumnsError,
    require_columns,
)
from homeband.sources import files
from homeband.sources.outputs import CSV_DIALECT, resolve_location
from homeband.sources.tables import build_stream_reader

# Spark's reader is used only to split files into chunks of complete records. Given a single boolean column, it
# copies anything else verbatim to the corrupt record column. After an unescaped quote, it reads to the end of
# the next well-formed quoted field.
_CSV_PARSE_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "unescapedQuoteHandling": "STOP_AT_CLOSING_QUOTE",
    "columnNameOfCorruptRecord": "stretch",
}
_COLUMNS_BY_SOURCE_NAME = {source: name for name, source in SOURCE_NAMES.items()}
_RECORD_SCHEMA = (
    "record_id bigint, file_name string, csv_text string, header array<string>"
)


def is_csv_location(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` refers to CSV files or a directory containing them."""
    return location.endswith((".csv", ".csv.gz")) or files.exists(
        spark, f"{location}/*.{{csv,csv.gz}}"
    )


def read_csv_records(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV records as typed listings or parse errors, as returned by ``csv_records.cast_records``.

    Columns are matched against each file's header by column name or source name, in any order. Columns missing
    from the headers are omitted. ``record_id`` is the record's 1-based position in its file, excluding the header.
    """
    header = spark.read.options(**CSV_DIALECT, multiLine=True).csv(location).columns
    columns = tuple(
        name for name in LISTING_COLUMNS if {name, SOURCE_NAMES[name]} & set(header)
    )
    fields = split_records(
        _records(spark.read, location, columns).filter("record_id > 0"), columns
    )
    require_columns(fields, ("uid",))
    return cast_records(fields)


def read_csv_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream raw CSV records, each with its file's ``header``. The header row itself is record 0."""
    return _records(
        build_stream_reader(spark), resolve_location(spark, input_dir), LISTING_COLUMNS
    )


def _records(
    reader: DataFrameReader | DataStreamReader, location: str, columns: tuple[str, ...]
) -> DataFrame:
    """Read and number each file's records. If a header lacks any of ``columns``, fail and report the file path."""

    def parse_header(text: str, path: str) -> list[str]:
        header = [
            _COLUMNS_BY_SOURCE_NAME.get(name, name)
            for name in next(csv.reader([text.lstrip("\N{BYTE ORDER MARK}")]))
        ]
        if missing := [SOURCE_NAMES[name] for name in columns if name not in header]:
            raise MissingColumnsError(f"The header of {path} lacks {missing}")
        return header

    def add_record_ids_and_headers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_path, header, record_id = None, None, 0
        for batch in batches:
            record_ids, headers = [], []
            for path, text in zip(batch["file_path"].to_pylist(), batch["csv_text"]):
                record_id += 1
                if path != current_path:
                    current_path = path
                    header = parse_header(text.as_py(), path)
                    record_id = 0
                record_ids.append(record_id)
                headers.append(header)
            yield batch.set_column(0, "record_id", pa.array(record_ids)).append_column(
                "header", pa.array(headers)
            )

    chunks = (
        reader.options(**_CSV_PARSE_OPTIONS)
        .schema("lone boolean, stretch string")
        .csv(location)
    )
    text = F.explode(
        extract_raw_records(
            F.coalesce("stretch", F.col("lone").cast("string"), F.lit('""'))
        )
    ).alias("csv_text")
    return chunks.select("_metadata.file_path", "_metadata.file_name", text).mapInArrow(
        add_record_ids_and_headers, _RECORD_SCHEMA
    )
