"""Read listings from any supported source and conform them to the declared schema."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from homeband.operators.csv_records import QUARANTINE_COLUMNS
from homeband.operators.revisions import STORED_LISTING_SCHEMA, merge_listing_versions
from homeband.schema import LISTING_FIELDS, require_columns
from homeband.session import staged
from homeband.sources import files
from homeband.sources.csv_files import is_csv_location, read_csv_records
from homeband.sources.keyed_table import KeyedTable
from homeband.sources.outputs import resolve_location

log = logging.getLogger(__name__)

CATALOG_PREFIX = "table:"
REJECTED_RECORDS_TABLE = "left_out_records"

# Receives the name and DataFrame of a table to include in a job's output.
ReportCallback = Callable[[str, DataFrame], object]


def open_listing_store(spark: SparkSession, location: str) -> KeyedTable:
    """Open the listing table that feeds are upserted into."""
    return KeyedTable(
        spark, location, STORED_LISTING_SCHEMA, ["uid"], merge_listing_versions
    )


def read_listings(
    spark: SparkSession,
    location: str,
    required: tuple[str, ...] = ("uid",),
    report: ReportCallback | None = None,
) -> DataFrame:
    """Read listings from CSV files, Parquet files, a listing store or a catalog table (``table:NAME``).

    Input columns may use their declared or source names and are returned with the declared names and types.
    Missing columns are omitted, or raise an error if they are ``required``. Malformed CSV records are
    dropped and passed to ``report`` as the table ``left_out_records``.
    """
    if location.startswith(CATALOG_PREFIX):
        source_df = _read_from_catalog(spark, location.removeprefix(CATALOG_PREFIX))
    else:
        source_df = _read_from_files(spark, resolve_location(spark, location), report)
    listings_df = _conform_to_schema(source_df)
    require_columns(listings_df, required)
    return listings_df


def _conform_to_schema(df: DataFrame) -> DataFrame:
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in input_columns else field.source} AS {field.type}) AS {field.name}"
            for field in LISTING_FIELDS
            if input_columns & {field.name, field.source}
        )
    )


def _read_from_catalog(spark: SparkSession, name: str) -> DataFrame:
    if not spark.catalog.tableExists(name):
        raise files.MissingInputError(f"Input not found: table {name}")
    return spark.table(name)


def _read_from_files(
    spark: SparkSession, location: str, report: ReportCallback | None
) -> DataFrame:
    if is_csv_location(spark, location):
        return _read_from_csv(spark, location, report)
    store = open_listing_store(spark, location)
    if store.exists():
        return store.read()
    df = spark.read.parquet(location)
    return (
        df.filter("problem IS NULL")
        if set(QUARANTINE_COLUMNS) <= set(df.columns)
        else df
    )


def _read_from_csv(
    spark: SparkSession, location: str, report: ReportCallback | None
) -> DataFrame:
    """Parse the files once and stage them as Parquet, because jobs make several passes over a few columns each."""
    records_df = staged(read_csv_records(spark, location))
    rejected_df = records_df.filter("problem IS NOT NULL").select(*QUARANTINE_COLUMNS)
    if rejected_count := rejected_df.count():
        log.warning(
            "%d unreadable records of %s are left out.", rejected_count, location
        )
    if report:
        report(REJECTED_RECORDS_TABLE, rejected_df)
    return records_df.filter("problem IS NULL")
