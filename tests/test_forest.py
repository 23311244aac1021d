"""Tests for the random forest model: feature encoding, tree structure, reproducibility and persistence."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array

from homeband.models.encoder import (
    LABEL,
    VECTOR,
    NoTrainingRowsError,
    encode_training_rows,
)
from homeband.models.forest import ForestSetting
from homeband.models.price_model import ModelNotLoadedError, PriceModel
from homeband.operators import encoding
from homeband.operators.cleaning import trainable_rows
from homeband.operators.sampling import train_test_split
from homeband.sources.tables import load
from tests.comparing import collect_by_key
from tests.samples import LOW, MIDDLE, listing, table

SMALL_FOREST_SETTING = ForestSetting(trees=5, max_depth=4)


@pytest.fixture(scope="module")
def split(spark, tiny_tables):
    return train_test_split(trainable_rows(load(spark, tiny_tables, "listings")))


@pytest.fixture(scope="module")
def training(split):
    return encode_training_rows(split[0])


def test_fitted_encoder_matches_feature_vectors_from_dataframe_operators(
    split, training
):
    train_df, test_df = split
    scales = encoding.fit_scales(train_df)
    vocabulary_df = encoding.fit_category_vocabulary(train_df)
    expected = collect_by_key(
        encoding.with_feature_vector(test_df, scales, vocabulary_df, "uid"),
        "uid",
        "features",
    )

    actual = collect_by_key(
        training.encoder.transform(test_df).withColumn(
            "features", vector_to_array(VECTOR)
        ),
        "uid",
        "features",
    )

    assert np.allclose(
        [actual[uid] for uid in expected], list(expected.values()), atol=1e-6
    )
    feature_names = collect_by_key(
        vocabulary_df.orderBy("slot"), "slot", "feature_name"
    ).values()
    assert [slot.name for slot in training.slots] == [*scales, *feature_names]


def test_every_category_is_one_hot_encoded(spark):
    train_df = spark.range(5000).selectExpr(
        "id AS uid", "IF(id = 0, '', 'town' || id) AS city", f"'{LOW}' AS price_range"
    )

    encoded = encode_training_rows(train_df, ["city"])

    assert len(encoded.slots) == 5000
    assert sorted(
        index for _, vector in encoded.vectors.collect() for index in vector.indices
    ) == list(range(5000))


def test_tree_splits_on_rare_categories_in_large_dataset(spark):
    train_df = spark.range(300_000).selectExpr(
        "id AS uid",
        "IF(id < 10, 'rare' || id, NULL) AS city",
        f"IF(id < 10, '{MIDDLE}', '{LOW}') AS price_range",
    )

    vectors_df = encode_training_rows(train_df, ["city"]).vectors

    tree = DecisionTreeClassifier(featuresCol=VECTOR, labelCol=LABEL, maxDepth=12).fit(
        vectors_df
    )
    assert tree.featureImportances.numNonzeros() == 10


def test_forest_distinguishes_rare_from_unseen_categories_in_large_dataset(spark):
    train_df = spark.range(100_000).selectExpr(
        "id AS uid",
        "IF(id < 4, 'rare' || id, NULL) AS city",
        f"IF(id < 4, '{MIDDLE}', '{LOW}') AS price_range",
    )

    model = PriceModel.fit(train_df, ForestSetting(trees=12, bootstrap=False), ["city"])

    assert len(model.slots) == 4 and all(model.importances().values())
    scored_df = model.predict(
        spark.range(5).selectExpr("id AS uid", "'rare' || id AS city")
    )
    middle_band_probs = {
        uid: probs[2]
        for uid, probs in collect_by_key(scored_df, "uid", "probabilities").items()
    }
    assert middle_band_probs.pop(4) < 0.001 and min(middle_band_probs.values()) > 0.25


@pytest.mark.parametrize("count", [1, 6])
def test_fit_handles_very_small_training_sets(spark, count):
    train_df = spark.range(count).selectExpr(
        "id AS uid", "'town' || id AS city", f"'{MIDDLE}' AS price_range"
    )

    model = PriceModel.fit(train_df, ForestSetting(trees=2, bootstrap=False), ["city"])

    assert set(
        collect_by_key(model.predict(train_df), "uid", "prediction").values()
    ) == {MIDDLE}


def test_fit_is_deterministic_for_a_seed_regardless_of_partitioning(split):
    train_df, test_df = split

    def fit_and_predict(df, seed):
        return collect_by_key(
            PriceModel.fit(df, SMALL_FOREST_SETTING, seed=seed).predict(test_df),
            "uid",
            "probabilities",
        )

    assert (
        fit_and_predict(train_df, 42)
        == fit_and_predict(train_df.repartition(7, "city"), 42)
        != fit_and_predict(train_df, 43)
    )


def test_forest_respects_hyperparameters(spark, training, tmp_path):
    setting = ForestSetting(
        trees=30, max_depth=6, min_leaf=3, min_split=25, bootstrap=False
    )

    forest = PriceModel.fit_encoded(training, setting).pipeline.stages[-1]

    forest.save(str(tmp_path / "forest"))
    nodes = (
        spark.read.parquet(str(tmp_path / "forest/data"))
        .select("treeID", "nodeData.*")
        .collect()
    )
    assert {node.treeID for node in nodes} == set(range(30))
    assert max(tree.depth for tree in forest.trees) == 6
    assert min(node.rawCount for node in nodes) == 13
    assert min(node.rawCount for node in nodes if node.leftChild >= 0) >= 25
    assert (
        sum(node.rawCount for node in nodes if node.leftChild < 0) == 30 * training.rows
    )


@pytest.mark.parametrize("size", [100, 40_000])
def test_min_leaf_size_is_independent_of_row_count(spark, size):
    train_df = spark.range(size).selectExpr(
        "id AS uid", "id % 2 / 1 AS latitude", f"'{LOW}' AS price_range"
    )

    forest = PriceModel.fit(
        train_df, ForestSetting(2, max_depth=None, min_leaf=2), ["latitude"]
    ).pipeline.stages[-1]

    assert (forest.getMinInstancesPerNode(), forest.getMaxDepth()) == (2, 30)


def test_rejects_max_depth_above_spark_limit():
    with pytest.raises(ValueError, match="at most 30 levels"):
        ForestSetting(max_depth=31)


def test_bands_missing_from_training_keep_their_index_with_zero_probability(spark):
    listings = [
        listing(uid, num_of_bathrooms=uid, price_range=LOW if uid < 10 else MIDDLE)
        for uid in range(20)
    ]
    train_df = trainable_rows(table(spark, "listings", listings))

    model = PriceModel.fit(train_df, ForestSetting(trees=10))

    predictions = collect_by_key(model.predict(train_df), "uid")
    assert model.classes == (LOW, MIDDLE)
    assert (predictions[0].prediction, predictions[19].prediction) == (LOW, MIDDLE)
    assert {
        row.probabilities[index] for row in predictions.values() for index in (1, 3, 4)
    } == {0.0}


def test_save_overwrites_existing_model_and_load_restores_it_from_disk(
    spark, split, training, tmp_path
):
    PriceModel.fit_encoded(training, SMALL_FOREST_SETTING, seed=1).save(
        spark, str(tmp_path)
    )
    new_model = replace(
        PriceModel.fit_encoded(training, SMALL_FOREST_SETTING),
        fill_values={"city": "é", "latitude": 0.1},
    )

    new_model.save(spark, str(tmp_path))

    loaded_model = PriceModel.load(spark, str(tmp_path))
    assert replace(loaded_model, pipeline=None) == replace(new_model, pipeline=None)
    assert collect_by_key(loaded_model.predict(split[1]), "uid") == collect_by_key(
        new_model.predict(split[1]), "uid"
    )
    assert sum(loaded_model.importances().values()) == pytest.approx(1)


# Simulate corrupt model metadata: a missing file, invalid JSON, an empty object, and a reference to a missing pipeline.
@pytest.mark.parametrize("card", [None, "half a fi", "{}", '{"pipeline": "gone"}'])
def test_load_raises_on_missing_or_corrupt_model(spark, tmp_path, card):
    if card is not None:
        (tmp_path / "model.json").write_text(card)

    with pytest.raises(ModelNotLoadedError, match="No model can be loaded"):
        PriceModel.load(spark, str(tmp_path))


def test_fit_raises_on_empty_training_set(spark):
    with pytest.raises(NoTrainingRowsError):
        PriceModel.fit(
            trainable_rows(
                table(spark, "listings", [listing(1, price_range="unknown")])
            )
        )
