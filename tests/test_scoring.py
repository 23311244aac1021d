from math import inf, nan

import numpy as np
import pytest

from homeband.models.price_model import ModelNotLoadedError
from homeband.models.scoring import NOT_LOADED_RESPONSE, Predictor
from homeband.plans import score
from homeband.sources.tables import table_path
from tests.samples import make_inputs, write_table


def test_missing_model_fails_all_requests_and_raises_on_evaluation(
    spark, tiny_tables, tmp_path
):
    missing_model_path = str(tmp_path / "nowhere")
    output_path = str(tmp_path / "out")

    responses_df = score.score_requests(
        spark,
        missing_model_path,
        table_path(tiny_tables, "score_requests"),
        output_path,
    )["answers"]

    assert responses_df.select(
        "success", "error", "prediction"
    ).distinct().collect() == [(False, NOT_LOADED_RESPONSE, None)]
    assert (
        Predictor(spark, missing_model_path).predict_one(make_inputs())["error"]
        == NOT_LOADED_RESPONSE
    )
    with pytest.raises(ModelNotLoadedError):
        score.evaluate_model(
            spark, missing_model_path, table_path(tiny_tables, "listings"), output_path
        )
