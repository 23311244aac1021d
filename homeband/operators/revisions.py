"""Deduplicate redelivered rows and select the latest revision per key.

These operators use aggregates rather than windows: each task partially aggregates its own rows, so a hot
key with many duplicates or revisions shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.schema import LISTING_COLUMNS, LISTING_SCHEMA

FEED_ORDER = ("sent_at", "feed_id")

# A stored listing records its source feed row, and whether its uid predates all feeds.
STORED_LISTING_SCHEMA = (
    f"{LISTING_SCHEMA}, sent_at timestamp_ntz, feed_id bigint, original boolean"
)


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ``id_column``, assuming that rows with the same id are identical.

    Streaming keeps only the id in state. Batch input is grouped by all columns, which avoids a sort.
    """
    return rows.dropDuplicates([id_column]) if rows.isStreaming else rows.distinct()


def latest(
    rows: DataFrame, key: str, order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per ``key`` according to ``order``, with nulls sorting lowest.

    Columns named in ``aggregates`` are computed over all the key's rows instead.
    """
    value_columns = [
        name for name in rows.columns if name not in (key, *order, *aggregates)
    ]
    latest_row = F.max(F.struct(*order, *value_columns)).alias("_newest")
    aggregated = rows.groupBy(key).agg(
        latest_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated.select(key, "_newest.*", *aggregates).select(rows.columns)


def deduplicate_revisions(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate feed rows, keeping ``feed_id`` and ``columns``."""
    return deduplicate_by_id(feed.select("feed_id", *columns), "feed_id")


def latest_revisions(feed: DataFrame) -> DataFrame:
    """Return the latest revision of each listing in a feed, regardless of arrival order."""
    return latest(feed, "uid", FEED_ORDER)


def listings_to_stored_rows(listings: DataFrame) -> DataFrame:
    """Convert listings to stored rows that any feed row supersedes.

    Loaded exports may contain duplicate uids. Full rows are shuffled for a merge only if duplicates exist.
    """
    versions = listings.select(
        *LISTING_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("sent_at"),
        F.lit(None).cast("bigint").alias("feed_id"),
        F.lit(True).alias("original"),
    )
    has_unique_uids = listings.groupBy("uid").count().filter("count > 1").isEmpty()
    return versions if has_unique_uids else merge_listing_versions(versions)


def feed_to_stored_rows(feed: DataFrame) -> DataFrame:
    """Convert the latest revisions in a feed to stored rows."""
    return latest_revisions(feed).select(
        *LISTING_COLUMNS, *FEED_ORDER, F.lit(False).alias("original")
    )


def merge_listing_versions(versions: DataFrame) -> DataFrame:
    """Merge versions into one stored row per uid. The merge is commutative, associative and idempotent."""
    return latest(versions, "uid", FEED_ORDER, original=F.bool_or("original"))


def with_merge_action(stored_listings: DataFrame) -> DataFrame:
    """Return stored listings with their ``merge_action``: ``kept``, ``updated`` or ``inserted``."""
    action = (
        F.when(F.col("feed_id").isNull(), "kept")
        .when(F.col("original"), "updated")
        .otherwise("inserted")
    )
    return stored_listings.select(
        *LISTING_COLUMNS, "feed_id", action.alias("merge_action")
    )
