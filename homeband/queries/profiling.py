"""Profiling queries for the raw listing table."""

from pyspark.sql import DataFrame, SparkSession

from homeband.operators import profiling
from homeband.queries.sql_parts import (
    BAND_CODE,
    BAND_LIST,
    render_each,
    round_half_even_sql,
)
from homeband.schema import BANDS, LISTING_FIELDS
from homeband.sources.tables import load


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the table's shape, column types and missing value counts."""
    return profiling.column_profile(load(spark, sf_dir, "listings"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type, count(*) AS row_count,
       count({name}) {f"FILTER (NOT isnan({name}))" if data_type == "double" else ""} AS present,
       row_count - present AS missing
FROM listings""" for ordinal, (name, _, data_type) in enumerate(LISTING_FIELDS, start=1)
)


def preview_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five listings, ordered by uid for a deterministic result."""
    return profiling.preview(load(spark, sf_dir, "listings"))


PREVIEW_LISTINGS_SQL = "SELECT * FROM listings ORDER BY uid LIMIT 5"


def price_range_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count listings per label, with percentages, class indices and frequency ranks."""
    return profiling.label_distribution(load(spark, sf_dir, "listings"))


PRICE_RANGE_DISTRIBUTION_SQL = f"""
SELECT price_range, listing_count, {round_half_even_sql("100 * listing_count", "sum(listing_count) OVER ()", 1)} AS percent,
       row_number() OVER (ORDER BY price_range)::INT - 1 AS class_index,
       row_number() OVER (ORDER BY listing_count DESC, price_range)::INT AS frequency_rank
FROM (SELECT price_range, count(*) AS listing_count FROM listings WHERE price_range IS NOT NULL GROUP BY ALL)"""


def geo_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's coordinates and class code for a scatter plot."""
    return profiling.geo_points(load(spark, sf_dir, "listings"))


_FILLED_COORDINATE = "if(isfinite({name}), {name}, (SELECT median({name}) FROM listings WHERE isfinite({name}))) AS {name}"

GEO_POINTS_SQL = f"""
SELECT uid, {render_each(_FILLED_COORDINATE, ["longitude", "latitude"])},
       if(price_range IS NULL, -1, dense_rank() OVER (ORDER BY price_range NULLS LAST)::INT - 1) AS class_code
FROM listings"""


def geo_price_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most common band per geographic grid cell, keeping the result small enough to plot."""
    return profiling.price_grid(load(spark, sf_dir, "listings"))


_BANDED = (
    f"(SELECT *, {BAND_CODE} AS code FROM listings WHERE price_range IN {BAND_LIST})"
)
_BAND_COUNTS = f"[{render_each('count(*) FILTER (code = {no})', BANDS)}]"

GEO_PRICE_GRID_SQL = f"""
SELECT floor(32 * latitude)::INT AS cell_y, floor(32 * longitude)::INT AS cell_x, count(*) AS listing_count,
       {BAND_LIST}[list_position({_BAND_COUNTS}, list_max({_BAND_COUNTS}))] AS top_band,
       list_max({_BAND_COUNTS}) / count(*) AS top_share, avg(code) AS mean_price_numeric
FROM {_BANDED} WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1, 2"""


def price_mix_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the band distribution by city and home type, with rollup subtotals."""
    return profiling.price_mix(load(spark, sf_dir, "listings"))


PRICE_MIX_BY_SEGMENT_SQL = f"""
SELECT CASE grouping(city, home_type) WHEN 0 THEN 'segment' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       city, home_type, count(*) AS listing_count, {_BAND_COUNTS} AS band_counts, avg(code) AS mean_price_numeric
FROM {_BANDED} GROUP BY ROLLUP (city, home_type) HAVING count(*) > 0"""
