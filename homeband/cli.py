"""Run homeband's jobs from the command line. A location is a path that Spark can read.

Listings may also be a catalog table (table:NAME), and OUTPUT/NAME refers to a table written by an earlier job.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from homeband.models.encoder import NoTrainingRowsError
from homeband.models.forest import ForestSetting
from homeband.models.price_model import ModelNotLoadedError, PriceModel
from homeband.models.scoring import Predictor
from homeband.models.search import SEARCH_SPACE, SearchPlan
from homeband.plans import analyze, ingest, prepare, rate, retrain, score, train, upsert
from homeband.queries.catalog import QUERIES
from homeband.schema import MissingColumnsError
from homeband.session import build_session
from homeband.sources import outputs
from homeband.sources.csv_files import read_csv_stream
from homeband.sources.files import MissingInputError
from homeband.sources.listings import read_listings
from homeband.sources.rating_service import ChatService
from homeband.sources.tables import load_lexicon, read_stream
from homeband.streaming.job import StreamJob
from homeband.streaming.listings import CsvIngest, TextFeatureUpdates
from homeband.streaming.predictions import AccuracyMonitor, LatestPredictions
from homeband.streaming.requests import RequestScoring, ValidationCounts

Tables = dict[str, DataFrame]

_MAX_DISPLAY_ROWS = 25
_EXPECTED_ERRORS = (
    MissingInputError,
    MissingColumnsError,
    ModelNotLoadedError,
    NoTrainingRowsError,
    rate.ServiceDownError,
)


def _train(
    spark: SparkSession,
    listings: str,
    model: str,
    output: str | None = None,
    space: dict | None = None,
    settings: int = SearchPlan.settings,
    folds: int = SearchPlan.folds,
    seed: int = SearchPlan.seed,
    max_rows: int = 0,
) -> Tables:
    """Explore, clean, split, tune, cross-validate, evaluate on held-out listings and save the classifier.

    --space overrides parts of the search space, as JSON such as '{"trees": [50, 100], "max_depth": [10]}'.
    --max-rows limits the number of labelled rows used to fit forests; 0 means no limit.
    """
    plan = SearchPlan(
        SEARCH_SPACE | (space or {}), settings, folds, seed, max_rows or None
    )
    return train.train_price_model(spark, listings, model, output, plan)


def _refit(
    spark: SparkSession, listings: str, model: str, setting: dict | None = None
) -> Tables:
    """Fit and save a model with fixed hyperparameters on all trainable listings, skipping the search.

    --setting is JSON like the best_setting of a training summary; the default is 100 trees of depth 10.
    """
    return train.refit_price_model(
        spark, listings, model, ForestSetting(**(setting or {}))
    )


def _model_info(spark: SparkSession, model: str) -> None:
    """Print a saved model's metadata, or report that no model can be loaded."""
    print(json.dumps(Predictor(spark, model).info(), indent=2))


def _predict(spark: SparkSession, model: str, properties: str) -> None:
    """Predict the price band for a property or a list of properties, given as JSON."""
    payload = json.loads(properties)
    predictions = Predictor(spark, model).predict_many(
        payload if isinstance(payload, list) else [payload]
    )
    print(json.dumps(predictions, indent=2, default=str))


def _rate(
    spark: SparkSession,
    listings: str,
    output: str,
    endpoint: str,
    service_model: str,
    key_variable: str | None = None,
    replies: str | None = None,
    tasks: int = rate.DEFAULT_NUM_TASKS,
    calls_per_task: int = rate.CONCURRENT_CALLS_PER_TASK,
) -> Tables:
    """Call an external LLM service to rate descriptions that have no valid response yet.

    --key-variable names the environment variable that holds the API key on the executors.
    """
    service = ChatService(endpoint, service_model, key_variable)
    return rate.rate_descriptions(
        spark, listings, service, output, replies, tasks, calls_per_task
    )


def _stream_csv(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> Tables:
    """Stream CSV files from a directory into the typed listings and quarantine tables."""
    job = CsvIngest(spark, output)
    job.start(read_csv_stream(spark, source), every).awaitTermination()
    return {"result": job.result()}


def _stream_records(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> Tables:
    """Stream a Parquet table of raw CSV records into the typed listings and quarantine tables."""
    return _run_streaming_job(CsvIngest(spark, output), source, every)


def _stream_requests(
    spark: SparkSession, source: str, output: str, model: str, every: str | None = None
) -> Tables:
    """Score a stream of requests with exactly-once semantics."""
    return _run_streaming_job(
        RequestScoring(spark, output, PriceModel.load(spark, model)), source, every
    )


def _stream_validation(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> Tables:
    """Maintain hourly counts of rejected requests by reason."""
    return _run_streaming_job(ValidationCounts(spark, output), source, every)


def _stream_accuracy(
    spark: SparkSession,
    source: str,
    output: str,
    listings: str,
    every: str | None = None,
) -> Tables:
    """Monitor the accuracy of each logged model version over a one-week sliding window."""
    reports = {}
    labelled_df = read_listings(
        spark, listings, ("uid", "price_range"), reports.setdefault
    )
    return reports | _run_streaming_job(
        AccuracyMonitor(spark, output, labelled_df), source, every
    )


def _stream_text(
    spark: SparkSession,
    source: str,
    output: str,
    dictionaries: str,
    every: str | None = None,
) -> Tables:
    """Incrementally update text features for new and changed listings."""
    return _run_streaming_job(
        TextFeatureUpdates(spark, output, load_lexicon(spark, dictionaries)),
        source,
        every,
    )


def _stream_predictions(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> Tables:
    """Maintain the latest logged prediction for each listing."""
    return _run_streaming_job(LatestPredictions(spark, output), source, every)


def _run_streaming_job(job: StreamJob, source: str, every: str | None) -> Tables:
    job.start(read_stream(job.spark, source, job.source), every).awaitTermination()
    return {"result": job.result()}


def _run_query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> Tables:
    """Run a predefined query on a directory of Parquet tables, writing the result if an output is given."""
    result_df = QUERIES[name](spark, tables)
    if output is None:
        return {name: result_df}
    with outputs.replacing(spark, output) as run:
        return {name: run.write(name, result_df)}


def _show_outputs(spark: SparkSession, output: str) -> None:
    """Print the current table paths and superseded runs of an output directory."""
    summary = {
        "current": outputs.get_current_table_paths(spark, output),
        "superseded": outputs.list_superseded_runs(spark, output),
    }
    print(json.dumps(summary, indent=2))


# Each parameter after the session becomes a CLI option, and the docstring becomes the help text.
COMMANDS: dict[str, Callable[..., Tables | None]] = {
    "ingest": ingest.ingest_csv,
    "export": ingest.export_csv,
    "upsert": upsert.upsert_listings,
    "explore": prepare.explore_listings,
    "validate": prepare.validate_listings,
    "prepare": prepare.prepare_training_table,
    "train": _train,
    "refit": _refit,
    "retrain": retrain.retrain_and_promote,
    "model-info": _model_info,
    "predict": _predict,
    "score-requests": score.score_requests,
    "score-feed": score.score_feed,
    "evaluate": score.evaluate_model,
    "explain": score.explain_model,
    "analyze": analyze.analyze_descriptions,
    "rate": _rate,
    "stream-csv": _stream_csv,
    "stream-records": _stream_records,
    "stream-requests": _stream_requests,
    "stream-validation": _stream_validation,
    "stream-accuracy": _stream_accuracy,
    "stream-text": _stream_text,
    "stream-predictions": _stream_predictions,
    "query": _run_query,
    "outputs": _show_outputs,
}


def _parse_hyperparameters(text: str) -> dict:
    params = json.loads(text)
    allowed_keys = list(asdict(ForestSetting()))
    if not isinstance(params, dict) or not params.keys() <= set(allowed_keys):
        raise argparse.ArgumentTypeError(
            f"expected a JSON object with keys among {allowed_keys}"
        )
    return params


_ARG_PARSERS = {str: str, int: int, dict: _parse_hyperparameters}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="homeband", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_ARG_PARSERS[(*get_args(param.annotation), param.annotation)[0]],
                required=param.default is param.empty,
                default=param.default,
                choices=(
                    sorted(QUERIES)
                    if (job, param.name) == (_run_query, "name")
                    else None
                ),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of each result table and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("homeband").setLevel(logging.INFO)
    try:
        tables = COMMANDS[options.pop("command")](build_session(), **options)
    except _EXPECTED_ERRORS as exc:
        print(f"homeband: {exc}", file=sys.stderr)
        return 1
    for name, df in (tables or {}).items():
        print(name)
        df.show(_MAX_DISPLAY_ROWS, truncate=60)
    return 0
