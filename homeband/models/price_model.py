"""The fitted price-band classifier and its persistence."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeband.functions.bands import argmax_band
from homeband.models.encoder import FeatureSlot, TrainingSet, encode_training_rows
from homeband.models.forest import PROBABILITY_COLUMN, ForestSetting, fit_forest
from homeband.models.locality import Octiles, sort_by_z_order
from homeband.operators.cleaning import (
    FillValues,
    compute_fill_values,
    stage_training_rows,
)
from homeband.schema import FEATURES, SEED
from homeband.sources import files

_MODEL_CARD_FILE = "model.json"


class ModelNotLoadedError(RuntimeError):
    """Raised when no model can be loaded from a location."""


@dataclass(frozen=True)
class PriceModel:
    """A ``PipelineModel`` that maps features to band probabilities, with its training metadata.

    ``classes`` are the bands seen in training, and ``fill_values`` are the medians and modes used to
    impute missing training values. A model trained on a large table also stores that table's ``octiles``.
    """

    pipeline: PipelineModel
    setting: ForestSetting
    slots: tuple[FeatureSlot, ...]
    classes: tuple[str, ...]
    training_rows: int
    fill_values: FillValues = field(default_factory=dict)
    octiles: Octiles = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        setting: ForestSetting = ForestSetting(),
        features: Sequence[str] = FEATURES,
        seed: int = SEED,
    ) -> "PriceModel":
        """Fit preprocessing and a forest on trainable rows."""
        return cls.fit_encoded(encode_training_rows(df, features), setting, seed)

    @classmethod
    def fit_listings(
        cls, listings: DataFrame, setting: ForestSetting = ForestSetting()
    ) -> "PriceModel":
        """Compute fill values from raw ``listings``, then fit on the rows that are trainable after imputation."""
        fill_values = compute_fill_values(listings)
        return replace(
            cls.fit(stage_training_rows(listings, fill_values), setting),
            fill_values=fill_values,
        )

    @classmethod
    def fit_encoded(
        cls, training: TrainingSet, setting: ForestSetting, seed: int = SEED
    ) -> "PriceModel":
        """Fit a forest on an already encoded training set."""
        pipeline = PipelineModel(
            [*training.encoder.stages, fit_forest(training, setting, seed)]
        )
        return cls(
            pipeline,
            setting,
            training.slots,
            training.classes,
            training.rows,
            octiles=training.octiles,
        )

    def in_scoring_order(self, df: DataFrame) -> DataFrame:
        """Z-order each partition by feature if the model has octiles. Speeds up ``predict`` with identical results."""
        return sort_by_z_order(df, self.octiles) if self.octiles else df

    def predict(self, df: DataFrame, only: Column | None = None) -> DataFrame:
        """Add ``prediction``, ``probabilities`` (in band order) and ``confidence`` to rows with features.

        Rows that do not satisfy ``only`` are kept with null outputs, so a mixed table is scored in a single pass.
        """
        probabilities = vector_to_array(PROBABILITY_COLUMN)
        if only is not None:
            probabilities = F.when(only, probabilities)
        return (
            self.pipeline.transform(df)
            .select(*df.columns, probabilities.alias("probabilities"))
            .select(
                *df.columns,
                argmax_band("probabilities").alias("prediction"),
                "probabilities",
                F.array_max("probabilities").alias("confidence"),
            )
        )

    def importances(self) -> dict[FeatureSlot, float]:
        """Return each slot's feature importance: its share of the forest's impurity reduction."""
        return dict(
            zip(
                self.slots,
                self.pipeline.stages[-1].featureImportances.toArray().tolist(),
            )
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to ``location``, replacing any previous model.

        The pipeline is written to a new directory, and ``model.json`` is pointed at it last. A scoring
        job that starts during the save, or after a failed one, still loads the previous model intact.
        """
        pipeline_dir = f"pipeline-{uuid.uuid4().hex}"
        self.pipeline.save(f"{location}/{pipeline_dir}")
        model_card = {
            "pipeline": pipeline_dir,
            "setting": asdict(self.setting),
            "classes": self.classes,
            "training_rows": self.training_rows,
            "fill_values": dict(self.fill_values),
            "slots": self.slots,
            "octiles": dict(self.octiles),
        }
        files.publish_json(spark, f"{location}/{_MODEL_CARD_FILE}", model_card)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "PriceModel":
        """Load the model using only the files at ``location``."""
        try:
            model_card = files.read_json(spark, f"{location}/{_MODEL_CARD_FILE}")
            return cls(
                PipelineModel.load(f"{location}/{model_card['pipeline']}"),
                ForestSetting(**model_card["setting"]),
                tuple(FeatureSlot(*slot) for slot in model_card["slots"]),
                tuple(model_card["classes"]),
                model_card["training_rows"],
                model_card["fill_values"],
                model_card.get("octiles", {}),
            )
        except (Py4JError, PySparkException, KeyError, TypeError, ValueError) as exc:
            raise ModelNotLoadedError(
                f"No model can be loaded from {location}. Train one first."
            ) from exc
