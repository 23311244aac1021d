"""CSV ingestion and export jobs."""

from pyspark.sql import DataFrame, SparkSession

from homeband.operators import csv_records
from homeband.schema import LISTING_COLUMNS, SOURCE_NAMES, require_columns
from homeband.sources.csv_files import is_csv_location, read_csv_records
from homeband.sources.listings import read_listings
from homeband.sources.outputs import resolve_location, replacing
from homeband.sources.tables import read_table, repartition_if_small


def ingest_csv(spark: SparkSession, source: str, output: str) -> dict[str, DataFrame]:
    """Load CSV exports into a typed listing table and quarantine invalid records.

    ``source`` points to CSV files or a Parquet table with one raw record per row. Writes ``listings`` and
    ``quarantine``; both include each row's source file name and record ID.
    """
    source = resolve_location(spark, source)
    if is_csv_location(spark, source):
        records = read_csv_records(spark, source)
    else:
        raw = repartition_if_small(read_table(spark, source, "listing_csv")).filter(
            ~csv_records.is_empty_or_header()
        )
        records = csv_records.cast_records(csv_records.split_records(raw))
    require_columns(records, LISTING_COLUMNS)
    columns_by_table = {
        "listings": csv_records.LOADED_COLUMNS,
        "quarantine": csv_records.QUARANTINE_COLUMNS,
    }
    with replacing(spark, output) as run:
        run.write_apart(records, csv_records.destination(), columns_by_table)
    return run.tables


def export_csv(spark: SparkSession, listings: str, output: str) -> None:
    """Export listings with their source column names for tools that only read CSV.

    Writes ``listings_csv``. The export cannot distinguish null from NaN, empty strings or null tokens such as 'N/A'.
    """
    with replacing(spark, output) as run:
        listings_df = repartition_if_small(
            read_listings(spark, listings, report=run.write)
        )
        run.write_csv("listings_csv", listings_df.withColumnsRenamed(SOURCE_NAMES))
