"""Batch scoring, evaluation and explanation jobs for a saved model."""

from pyspark.sql import DataFrame, SparkSession

from homeband.functions.bands import is_valid_band
from homeband.models.price_model import PriceModel
from homeband.models.response import response_curves
from homeband.models.scoring import PREDICTION_COLUMNS, Predictor, score_listings
from homeband.models.studies import against_actual, top_importances
from homeband.operators import metrics
from homeband.operators.cleaning import stage_training_rows
from homeband.operators.revisions import FEED_ORDER, latest_revisions
from homeband.operators.sampling import exact_sample
from homeband.schema import INPUT_COLUMNS, LABELLED_INPUTS
from homeband.session import releasing_scratch
from homeband.sources.listings import read_listings
from homeband.sources.outputs import replacing
from homeband.sources.tables import read_table, repartition_if_small


def score_requests(
    spark: SparkSession, model: str, requests: str, output: str
) -> dict[str, DataFrame]:
    """Score every request with the saved model, recording an error for each failure.

    Writes ``answers``. If the model cannot be loaded, the job still completes and every row reports that error.
    """
    requests_df = repartition_if_small(read_table(spark, requests, "score_requests"))
    with replacing(spark, output) as run:
        run.write("answers", Predictor(spark, model).score(requests_df))
    return run.tables


def score_feed(
    spark: SparkSession, model: str, feed: str, output: str
) -> dict[str, DataFrame]:
    """Predict a price band for the latest revision of each listing in the feed.

    Missing values are imputed with the model's saved fill values. Writes ``feed_predictions``, one row per uid.
    """
    price_model = PriceModel.load(spark, model)
    latest_listings = latest_revisions(
        read_table(spark, feed, "listing_feed").select(
            "uid", *FEED_ORDER, *INPUT_COLUMNS
        )
    )
    scored = score_listings(latest_listings, price_model, fill=True)
    with replacing(spark, output) as run:
        run.write(
            "feed_predictions",
            scored.select("uid", "feed_id", "error", *PREDICTION_COLUMNS),
        )
    return run.tables


def evaluate_model(
    spark: SparkSession,
    model: str,
    listings: str,
    output: str,
    sample_size: int | None = None,
) -> dict[str, DataFrame]:
    """Evaluate the saved model on labelled listings, or a random sample of them, without imputation.

    Writes ``evaluation_details`` per listing, ``failed_listings`` with their errors, and ``evaluation``
    per band and overall. Results on the model's own training table are not holdout metrics.
    """
    price_model = PriceModel.load(spark, model)
    columns = [
        "uid",
        "actual",
        "predicted",
        metrics.is_correct().alias("correct"),
        "confidence",
        "probabilities",
    ]
    with replacing(spark, output) as run:
        labelled = read_listings(spark, listings, LABELLED_INPUTS, run.write).filter(
            is_valid_band("price_range")
        )
        scored = against_actual(
            score_listings(
                repartition_if_small(exact_sample(labelled, sample_size)), price_model
            )
        )
        details = run.write("evaluation_details", scored.select(*columns, "error"))
        run.write_all(
            {
                "failed_listings": details.filter("error IS NOT NULL").select(
                    "uid", "actual", "error"
                ),
                "evaluation": metrics.accuracy_with_failures(
                    metrics.count_predictions(details)
                ),
            }
        )
    return run.tables


def explain_model(
    spark: SparkSession, model: str, listings: str, output: str
) -> dict[str, DataFrame]:
    """Report the saved model's feature importances and how its predicted band varies with each numeric input.

    Writes ``top_features`` and ``response_curves``. Missing values are imputed with the model's fill values, if any.
    """
    price_model = PriceModel.load(spark, model)
    with releasing_scratch(spark), replacing(spark, output) as run:
        raw = read_listings(spark, listings, LABELLED_INPUTS, run.write)
        curves = response_curves(
            price_model, stage_training_rows(raw, price_model.fill_values or None)
        )
        run.write_reports(
            {
                "top_features": top_importances(spark, price_model),
                "response_curves": curves.orderBy("feature", "percentile"),
            }
        )
    return run.tables
