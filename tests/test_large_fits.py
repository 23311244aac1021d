"""Tests for data layout when training and scoring on large tables, and for fit concurrency."""

import threading
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from homeband.models.encoder import VECTOR, encode_training_rows
from homeband.models.forest import ForestSetting, concurrent_fits, fit_forest
from homeband.models.locality import repartition_by_z_order, sort_by_z_order
from homeband.models.price_model import PriceModel
from homeband.models.scoring import score_listings
from homeband.session import materialize
from tests.comparing import is_jit_compilable, collect_by_key, get_executed_plan
from tests.samples import LOW, MIDDLE, listing, table

NUM_ROWS = 200_000


def make_synthetic_listings(spark, num_rows):
    """Generate synthetic listings whose price band is determined by latitude."""
    df = spark.range(num_rows).selectExpr(
        "id AS uid", "pmod(hash(id), 1000) / 10 AS latitude"
    )
    return df.withColumn(
        "price_range", F.when(F.col("latitude") < 50, LOW).otherwise(MIDDLE)
    )


def collect_training_vectors(training):
    columns = F.spark_partition_id().alias("partition"), vector_to_array(VECTOR)[
        0
    ].alias("latitude")
    return training.vectors.select(*columns).toArrow()


@pytest.fixture(scope="module")
def training(spark):
    return encode_training_rows(make_synthetic_listings(spark, NUM_ROWS), ["latitude"])


@pytest.fixture(scope="module")
def model(training):
    return PriceModel.fit_encoded(training, ForestSetting(trees=2, max_depth=2))


def test_large_training_set_keeps_all_rows_and_clusters_deterministically(
    spark, training
):
    vectors = collect_training_vectors(training)

    assert len(vectors) == NUM_ROWS
    assert np.count_nonzero(np.abs(np.diff(vectors["latitude"])) > 1) < 100
    assert vectors == collect_training_vectors(
        encode_training_rows(
            make_synthetic_listings(spark, NUM_ROWS).repartition(3, "latitude"),
            ["latitude"],
        )
    )


def test_z_order_partitions_are_balanced_with_constant_or_null_features(spark):
    df = spark.range(8000).selectExpr(
        "nullif(id, 7) AS uid", "IF(id % 2 = 0, -1D, NULL) AS latitude"
    )

    repartitioned_df = repartition_by_z_order(df, {"latitude": [-1.0] * 7}, 4)

    partition_sizes = [
        size
        for _, size in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 8000 and partition_sizes == pytest.approx(
        [2000] * 4, rel=0.1
    )


def test_z_order_repartition_sorts_by_precomputed_keys(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    octiles = {f"x{i}": [-1.0, 0.0, 0.0, 1.0, 2.0, 3.0, 4.0] for i in range(22)}
    feature_exprs = (
        f"nullif(pmod(hash(id % 40, '{name}'), 6) + id % 3 - 2D, 2D) AS {name}"
        for name in octiles
    )
    df = materialize(spark.range(300).selectExpr("id AS uid", *feature_exprs))

    def z_order_key(row):
        buckets = [
            sum(row[name] is not None and row[name] > split for split in splits)
            for name, splits in octiles.items()
        ]
        return [
            bucket // divisor for divisor in (4, 2, 1) for bucket in buckets
        ], row.uid

    repartitioned_df = repartition_by_z_order(df, octiles, 1)

    assert repartitioned_df.collect() == sorted(df.collect(), key=z_order_key)
    (sort_node,) = (
        line
        for line in get_executed_plan(repartitioned_df).splitlines()
        if "Sort [" in line
    )
    assert "x0" not in sort_node and is_jit_compilable(repartitioned_df)


@pytest.mark.parametrize("width", [1, 15, 21])
def test_z_order_uses_single_sort_key_for_up_to_21_features(spark, setting, width):
    setting("spark.sql.adaptive.enabled", "false")
    splits = [-1.0, 0.0, 0.0, 1.0, 2.0, 3.0, 4.0]
    choices = "array(NULL, double('-inf'), -1D, -0D, 0.5D, 1D, 2D, 3D, 3.5D, 9D, double('nan'))"
    feature_names = [f"x{i}" for i in range(width)]
    feature_exprs = (
        f"{choices}[pmod(hash(id % 40, '{name}'), 9) + int(id % 3)] AS {name}"
        for name in feature_names
    )
    df = materialize(
        spark.range(300, numPartitions=1).selectExpr("id AS uid", *feature_exprs)
    )

    def z_order_key(row):
        buckets = [
            0 if row[name] is None else np.searchsorted(splits, row[name])
            for name in feature_names
        ]
        return [
            bucket // divisor for divisor in (4, 2, 1) for bucket in buckets
        ], row.uid

    sorted_df = sort_by_z_order(df, dict.fromkeys(feature_names, splits), "uid")

    assert [row.uid for row in sorted_df.collect()] == [
        row.uid for row in sorted(df.collect(), key=z_order_key)
    ]
    (sort_node,) = (
        line for line in get_executed_plan(sorted_df).splitlines() if "Sort [" in line
    )
    assert sort_node.count(" ASC ") == 2


def test_reloaded_model_clusters_rows_without_changing_predictions(
    spark, model, tmp_path
):
    df = make_synthetic_listings(spark, 500).coalesce(1)
    model.save(spark, str(tmp_path))

    loaded_model = PriceModel.load(spark, str(tmp_path))

    scored_df = loaded_model.predict(loaded_model.in_scoring_order(df))
    assert (
        np.count_nonzero(
            np.abs(np.diff([row.latitude for row in scored_df.collect()])) > 20
        )
        < 8
    )
    assert collect_by_key(scored_df, "uid") == collect_by_key(model.predict(df), "uid")


def test_partition_row_count_is_capped_with_few_features(spark):
    narrow_training = encode_training_rows(
        make_synthetic_listings(spark, 300_000), ["latitude"], fits_at_once=8
    )

    partition_sizes = np.bincount(
        collect_training_vectors(narrow_training)["partition"]
    )

    assert partition_sizes.sum() == 300_000 and partition_sizes.max() <= 1 << 17


def test_folds_that_saturate_executors_are_fitted_sequentially(spark, training):
    cores = spark.sparkContext.defaultParallelism

    def get_concurrency(num_rows, num_partitions):
        return concurrent_fits(
            replace(training, rows=num_rows, partitions=num_partitions),
            [ForestSetting()],
        )

    assert get_concurrency(256_000 * cores, 2 * cores) == 1 < get_concurrency(10_000, 1)


def test_oversized_fit_disables_node_id_cache_and_produces_same_forest(spark):
    df = make_synthetic_listings(spark, 2000).withColumn(
        "city", F.expr("'town' || uid % 5")
    )
    small_training = encode_training_rows(df, ["latitude", "city"])
    forest_setting = ForestSetting(trees=4)

    cached_forest, uncached_forest = (
        fit_forest(training, forest_setting)
        for training in (small_training, replace(small_training, rows=10**10))
    )

    assert (cached_forest.getCacheNodeIds(), uncached_forest.getCacheNodeIds()) == (
        True,
        False,
    )
    assert (
        cached_forest.toDebugString.splitlines()[1:]
        == uncached_forest.toDebugString.splitlines()[1:]
    )
    assert cached_forest.featureImportances == uncached_forest.featureImportances
    assert (
        cached_forest.transform(small_training.vectors).collect()
        == uncached_forest.transform(small_training.vectors).collect()
    )


def test_score_listings_clusters_rows_without_changing_predictions(spark, model):
    incoming_rows = [listing(uid, latitude=uid * 37 % 100 + 0.5) for uid in range(200)]
    df = table(spark, "listings", incoming_rows).coalesce(1)

    scored_df = score_listings(df, model)

    assert (
        np.count_nonzero(
            np.abs(np.diff([row.latitude for row in scored_df.collect()])) > 20
        )
        < 8
    )
    assert collect_by_key(scored_df, "uid") == collect_by_key(
        score_listings(df, replace(model, octiles={})), "uid"
    )
