"""Tests that optimizations for large or skewed tables preserve results and balance work across tasks."""

import pytest
from pyspark.sql import functions as F

from homeband.operators import joins, prediction_log
from homeband.queries.catalog import QUERIES
from homeband.sources.tables import load
from tests.comparing import get_executed_plan


def assert_equal_tables(left_df, right_df):
    assert left_df.count() == right_df.count()
    assert left_df.exceptAll(right_df.select(left_df.columns)).isEmpty()


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one join key and a third have a null key."""
    return spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def dimension(spark):
    """Return a dimension table whose int join key hashes differently from the fact table's bigint key."""
    return spark.range(50_000).selectExpr("int(id) AS key", "-id AS detail")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(facts, dimension, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)

    assert len(joins.find_hot_keys(facts, "key")) == 2
    assert_equal_tables(
        joins.salted_join(facts, dimension, "key", "id", how),
        facts.join(dimension, "key", how),
    )


def test_find_hot_keys_does_not_truncate_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 25)

    salt_counts = joins.find_hot_keys(
        spark.range(150_000).selectExpr("id % 1500 AS key"), "key"
    )

    assert list(salt_counts.values()) == [4] * 1500


def test_salted_join_balances_partitions(spark, facts, dimension, monkeypatch, setting):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")

    joined_df = joins.salted_join(facts, dimension, "key", "id", "left")

    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / len(partition_sizes)


def test_dimension_is_broadcast_only_within_size_threshold(
    facts, dimension, monkeypatch, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" in get_executed_plan(
        joins.join_dimension(facts, dimension, "key", "id")
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    assert "Broadcast" not in get_executed_plan(
        joins.join_dimension(facts, dimension, "key", "id")
    )
    assert not joins.can_broadcast(
        dimension.limit(2).selectExpr("repeat('x', 60000) AS text")
    )


@pytest.mark.parametrize("name", ["confident_mistakes", "sampled_accuracy_estimate"])
def test_top_n_per_version_is_applied_before_shuffle(spark, tables, name):
    plan_lines = get_executed_plan(QUERIES[name](spark, tables)).splitlines()

    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_rejects_sample_size_above_window_group_limit_threshold(spark, tables):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        prediction_log.sampled_accuracy(
            load(spark, tables, "prediction_log"),
            load(spark, tables, "listings"),
            10**6,
        )


@pytest.mark.parametrize(
    "name",
    [
        "accuracy_by_city",
        "geo_price_grid",
        "standardize_features",
        "pending_enrichment",
    ],
)
def test_unused_description_column_is_pruned(spark, tables, setting, name):
    setting("spark.sql.maxMetadataStringLength", "10000")

    assert "description" not in get_executed_plan(QUERIES[name](spark, tables))
