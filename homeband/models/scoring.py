"""Score requests and listings with a saved model. Invalid rows get a per-row error and never fail the job."""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeband.functions.numbers import all_not_null
from homeband.models.price_model import ModelNotLoadedError, PriceModel
from homeband.operators.cleaning import (
    impute_missing,
    with_derived_features,
    with_model_values,
)
from homeband.operators.requests import parse_and_validate_requests, with_property_index
from homeband.operators.revisions import deduplicate_by_id
from homeband.operators.validation import with_validation_error
from homeband.schema import BANDS, NUMBER_OR_FLAG_INPUTS, REQUIRED_FEATURES
from homeband.session import create_local_dataframe

log = logging.getLogger(__name__)

PREDICTION_ERROR = "Prediction error"
NOT_LOADED = "Model not loaded"
NOT_LOADED_RESPONSE = "Model not loaded. Please check model file."

PREDICTION_COLUMNS = ("prediction", "probabilities", "confidence")
RESPONSE_COLUMNS = ("success", "error", *PREDICTION_COLUMNS, "scored_at")
RESPONSE_SCHEMA = (
    "request_id bigint, batch_id bigint, success boolean, error string, "
    "prediction string, probabilities array<double>, confidence double, scored_at timestamp"
)


def score_listings(
    listings: DataFrame, model: PriceModel, fill: bool = False
) -> DataFrame:
    """Add ``error`` and the prediction. Raw values are validated first, then missing ones are imputed if ``fill``."""
    validated_df = with_validation_error(listings)
    return _predict_valid_rows(
        impute_missing(validated_df, model.fill_values) if fill else validated_df, model
    )


def score_requests(requests: DataFrame, model: PriceModel | None) -> DataFrame:
    """Return one response per distinct request, in batch or streaming mode. Successes get a ``scored_at`` timestamp."""
    validated_df = deduplicate_by_id(
        parse_and_validate_requests(
            requests.select("request_id", "batch_id", "payload")
        ),
        "request_id",
    )
    if model is None:
        column_types = dict(
            zip(PREDICTION_COLUMNS, ("string", "array<double>", "double"))
        )
        null_cols = {
            name: F.lit(None).cast(data_type)
            for name, data_type in column_types.items()
        }
        scored_df = validated_df.withColumns(
            {"error": F.lit(NOT_LOADED_RESPONSE), **null_cols}
        )
    else:
        scored_df = _predict_valid_rows(validated_df, model)
    success = F.col("error").isNull()
    responses = scored_df.withColumns(
        {"success": success, "scored_at": F.when(success, F.current_timestamp())}
    )
    return responses.select("request_id", "batch_id", *RESPONSE_COLUMNS)


def _predict_valid_rows(df: DataFrame, model: PriceModel) -> DataFrame:
    error = F.coalesce(
        "error", F.when(~all_not_null(NUMBER_OR_FLAG_INPUTS), PREDICTION_ERROR)
    )
    features = with_derived_features(with_model_values(df)).withColumn("error", error)
    prepared_df = (
        _limit_partitions_to_cores(features)
        if features.isStreaming
        else model.in_scoring_order(features)
    )
    return model.predict(prepared_df, only=F.col("error").isNull())


def _limit_partitions_to_cores(stream: DataFrame) -> DataFrame:
    """Coalesce the stream to at most one partition per core.

    Each task deserializes a copy of the forest, and every micro-batch would otherwise run a task per state partition.
    """
    return stream.coalesce(stream.sparkSession.sparkContext.defaultParallelism)


class Predictor:
    """Serves predictions from the model at ``location``. If it cannot be loaded, every request gets an error."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = location
        self.model: PriceModel | None = None
        self.reload()

    def reload(self) -> bool:
        """Reload the model, for example after retraining, and return whether loading succeeded."""
        try:
            self.model = PriceModel.load(self._spark, self.location)
        except ModelNotLoadedError as exc:
            log.warning("%s", exc)
            self.model = None
        return self.model is not None

    def info(self) -> dict[str, Any]:
        """Return the model's metadata and required features, or an error if no model is loaded."""
        if self.model is None:
            return {"model_loaded": False, "error": NOT_LOADED}
        return {
            "model_loaded": True,
            "model_name": "Random Forest",
            "model_type": type(self.model.pipeline.stages[-1]).__name__,
            "model_path": self.location,
            "setting": self.model.setting.choices(),
            "setting_in_effect": self.model.setting.in_effect().choices(),
            "training_rows": self.model.training_rows,
            "price_classes": list(self.model.classes),
            "required_features": list(REQUIRED_FEATURES),
        }

    def score(self, requests: DataFrame) -> DataFrame:
        """Score a DataFrame with ``request_id``, ``batch_id`` and JSON ``payload`` columns."""
        responses = with_property_index(score_requests(requests, self.model), requests)
        return responses.select(
            "request_id", "batch_id", "property_index", *RESPONSE_COLUMNS
        )

    def predict_many(
        self, properties: Sequence[Mapping[str, Any]]
    ) -> list[dict[str, Any]]:
        """Score property dicts keyed by source name. Responses keep the input order, with probabilities by band."""
        rows = [
            (index, 0, _to_json_payload(inputs))
            for index, inputs in enumerate(properties)
        ]
        requests = create_local_dataframe(
            self._spark, rows, "request_id bigint, batch_id bigint, payload string"
        )
        responses = score_requests(requests, self.model).selectExpr(
            "request_id AS property_index", *RESPONSE_COLUMNS
        )
        return [
            row.asDict()
            | {
                "probabilities": (
                    dict(zip(BANDS, row.probabilities)) if row.success else None
                )
            }
            for row in sorted(responses.collect(), key=lambda row: row.property_index)
        ]

    def predict_one(self, inputs: Mapping[str, Any]) -> dict[str, Any]:
        """Score a single property."""
        return self.predict_many([inputs])[0]


def _to_json_payload(inputs: Any) -> str | None:
    """Serialize an input dict to strict JSON, converting NumPy scalars to Python ones and NaN and infinity to null."""
    if not isinstance(inputs, Mapping):
        return None

    def to_json_value(value: Any) -> Any:
        value = value.item() if isinstance(value, np.generic) else value
        return None if isinstance(value, float) and not math.isfinite(value) else value

    return json.dumps(
        {key: to_json_value(inputs[key]) for key in REQUIRED_FEATURES if key in inputs},
        default=str,
    )
