"""Incremental upserts into the listing store."""

from pyspark.sql import DataFrame, SparkSession

from homeband.operators.revisions import (
    feed_to_stored_rows,
    listings_to_stored_rows,
    with_merge_action,
)
from homeband.schema import LISTING_COLUMNS
from homeband.sources.listings import open_listing_store, read_listings
from homeband.sources.tables import read_table


def upsert_listings(
    spark: SparkSession, feed: str, store: str, listings: str | None = None
) -> dict[str, DataFrame]:
    """Upsert new and revised listings into the listing store.

    A new ``store`` is initialized from ``listings``; later upserts rewrite only the buckets affected by the feed.
    The latest revision per uid is kept, so partial, late and duplicate feed deliveries are safe. Every job that
    reads listings accepts ``store`` as its input path.
    """
    changes = feed_to_stored_rows(read_table(spark, feed, "listing_feed"))
    table = open_listing_store(spark, store)
    reports = {}
    if listings is not None and not table.exists():
        initial_listings = read_listings(
            spark, listings, LISTING_COLUMNS, reports.setdefault
        )
        changes = changes.unionByName(listings_to_stored_rows(initial_listings))
    table.upsert(changes)
    return reports | {"listings": with_merge_action(table.read())}
