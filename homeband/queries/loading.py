"""Queries for loading listings from CSV exports and the revision feed."""

from pyspark.sql import DataFrame, SparkSession

from homeband.operators import csv_records, profiling
from homeband.plans import ingest, upsert
from homeband.queries.sql_parts import render_each, union_each
from homeband.schema import LISTING_COLUMNS, LISTING_FIELDS
from homeband.session import new_scratch_path
from homeband.sources.listings import read_listings
from homeband.sources.tables import load, repartition_if_small, table_path


def ingest_listing_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw CSV records and return each as a typed listing or with its quarantine reason."""
    tables = ingest.ingest_csv(
        spark, table_path(sf_dir, "listing_csv"), new_scratch_path(spark, "ingest")
    )
    all_records = tables["listings"].unionByName(
        tables["quarantine"], allowMissingColumns=True
    )
    return all_records.select("record_id", "file_name", "problem", *LISTING_COLUMNS)


_NULL_TOKENS = "['', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None']"
_IS_NUMBER = r"regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
_CASTS = {
    "string": "{0}",
    "boolean": "CASE WHEN lower({0}) IN ('true', '1') THEN true WHEN lower({0}) IN ('false', '0') THEN false END",
    "double": f"CASE WHEN {_IS_NUMBER} AND isfinite(try_cast({{0}} AS DOUBLE)) THEN try_cast({{0}} AS DOUBLE) END",
    "int": f"CASE WHEN {_IS_NUMBER} AND try_cast({{0}} AS DOUBLE) % 1 = 0 THEN try_cast({{0}} AS INT) END",
    "bigint": f"CASE WHEN {_IS_NUMBER} AND try_cast({{0}} AS DOUBLE) % 1 = 0 THEN try_cast({{0}} AS BIGINT) END",
}
_TYPED_FIELDS = ", ".join(
    f"{_CASTS[data_type].format(f'{name}_text')} AS {name}"
    for name, _, data_type in LISTING_FIELDS
)

CSV_RECORDS_CTE = f"""
raw AS (
    SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1) AS raw
    FROM listing_csv WHERE csv_text <> ''
), unquoted AS (
    SELECT *, list_transform(raw, lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields FROM raw
), texts AS (
    SELECT record_id, file_name, len(raw) > 16 OR coalesce(array_to_string(raw, ','), '') <> csv_text AS malformed,
           {render_each("if(fields[{no}] IN nulls, NULL, fields[{no}]) AS {name}_text", LISTING_COLUMNS)}
    FROM (SELECT *, {_NULL_TOKENS} AS nulls FROM unquoted)
    WHERE fields[1] IS DISTINCT FROM 'uid'
), typed AS (
    SELECT *, {_TYPED_FIELDS} FROM texts
), records AS (
    SELECT *, CASE WHEN malformed THEN 'malformed'
                   WHEN uid IS NULL THEN 'bad_uid'
                   WHEN {render_each("({name}_text IS NOT NULL AND {name} IS NULL)", LISTING_COLUMNS, " OR ")}
                   THEN 'bad_value' END AS problem
    FROM typed
)"""

INGEST_LISTING_CSV_SQL = f"""
WITH {CSV_RECORDS_CTE}
SELECT record_id, file_name, problem, {render_each("if(problem IS NULL, {name}, NULL) AS {name}", LISTING_COLUMNS)}
FROM records"""


def csv_field_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null fields and cast failures per export file and column."""
    records = repartition_if_small(load(spark, sf_dir, "listing_csv")).filter(
        ~csv_records.is_empty_or_header()
    )
    return csv_records.field_quality(csv_records.split_records(records))


_FIELD_QUALITY = """
SELECT file_name, '{name}' AS column_name, count(*) AS records, count(*) - count({name}_text) AS null_fields,
       count({name}_text) - count({name}) AS unfit_fields
FROM records WHERE NOT malformed GROUP BY file_name"""

CSV_FIELD_QUALITY_SQL = (
    f"WITH {CSV_RECORDS_CTE} {union_each(_FIELD_QUALITY, LISTING_COLUMNS)}"
)


def csv_export_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the listings through CSV and count lost or altered values per column."""
    output = new_scratch_path(spark, "export")
    ingest.export_csv(spark, table_path(sf_dir, "listings"), output)
    return profiling.changed_values(
        load(spark, sf_dir, "listings"), read_listings(spark, f"{output}/listings_csv")
    )


_HAS_INFINITY = render_each(
    "isinf({name})",
    [name for name, _, data_type in LISTING_FIELDS if data_type == "double"],
    " OR ",
)
_LOSSES = f"""
SELECT '{{name}}' AS column_name, count({{name}}) AS present,
       count({{name}}) FILTER ({{name}}::VARCHAR IN {_NULL_TOKENS} OR {_HAS_INFINITY}) AS lost, 0::BIGINT AS altered
FROM listings"""

CSV_EXPORT_LOSSES_SQL = union_each(_LOSSES, LISTING_COLUMNS)


def upsert_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into a stored copy of the listings and return the result."""
    feed_path = table_path(sf_dir, "listing_feed")
    listings_path = table_path(sf_dir, "listings")
    return upsert.upsert_listings(
        spark, feed_path, new_scratch_path(spark, "store"), listings_path
    )["listings"]


LATEST_REVISIONS_CTE = """
revisions AS (
    SELECT * FROM listing_feed QUALIFY row_number() OVER (PARTITION BY uid ORDER BY sent_at DESC, feed_id DESC) = 1
)"""

UPSERT_LISTINGS_SQL = f"""
WITH {LATEST_REVISIONS_CTE}
SELECT *, NULL::BIGINT AS feed_id, 'kept' AS merge_action FROM listings ANTI JOIN revisions USING (uid)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at), if(uid IN (SELECT uid FROM listings), 'updated', 'inserted') AS merge_action
FROM revisions"""
