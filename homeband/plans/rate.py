"""Resumable job that rates descriptions with an external language service, avoiding duplicate calls."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeband.operators import enrichment
from homeband.operators.enrichment import RatingService
from homeband.operators.joins import salted_join
from homeband.operators.revisions import latest
from homeband.schema import TABLE_SCHEMAS
from homeband.session import create_local_dataframe, staged
from homeband.sources import files
from homeband.sources.call_journal import CALL_SCHEMA, CallJournal, read_recorded_calls
from homeband.sources.listings import read_listings
from homeband.sources.outputs import replacing
from homeband.sources.tables import read_table, repartition_if_small

DEFAULT_NUM_TASKS = 4
CONCURRENT_CALLS_PER_TASK = 16

_CALLS_PER_BATCH = 2000
_COMMIT_MARKER = "_booked.json"


class ServiceDownError(RuntimeError):
    """Raised when many new prompts fail consecutively, e.g. because of an outage or an invalid access key."""


def rate_descriptions(
    spark: SparkSession,
    listings: str,
    service: RatingService,
    output: str,
    replies: str | None = None,
    tasks: int = DEFAULT_NUM_TASKS,
    calls_per_task: int = CONCURRENT_CALLS_PER_TASK,
) -> dict[str, DataFrame]:
    """Send the prompt of every unrated listing to a language service and record each reply or failure.

    Listings that already have a usable reply in ``replies`` are skipped, and identical prompts are deduplicated.
    In a single pass, ``tasks`` tasks each make ``calls_per_task`` concurrent calls and log them to ``journal``.
    After an interruption or executor loss, only in-flight calls are resent, with the same idempotency key so that
    the service can detect duplicates. A rerun requests only missing or unusable replies. The job fails fast
    if the service appears to be down.

    Writes ``replies``: the existing replies plus one for each previously unrated listing.
    """
    if replies is None:
        existing_replies = create_local_dataframe(
            spark, [], TABLE_SCHEMAS["enrichment_replies"]
        )
    else:
        existing_replies = read_table(spark, replies, "enrichment_replies")
    with replacing(spark, output) as run:
        descriptions = repartition_if_small(
            read_listings(spark, listings, ("uid", "description"), run.write)
        )
        unrated_prompts = enrichment.build_rating_prompts(
            enrichment.get_unrated_listings(
                descriptions, repartition_if_small(existing_replies)
            )
        )
        prompts = staged(
            unrated_prompts.selectExpr(
                "uid", "prompt", "sha2(prompt, 256) AS prompt_key"
            )
        )

        ledger_path = f"{output}/calls"
        journal_root = f"{output}/journal"
        _recover_interrupted_runs(spark, journal_root, ledger_path)
        pending_prompts = staged(
            _get_pending_prompts(prompts, _read_prompt_outcomes(spark, ledger_path))
        )
        _send_prompts(
            pending_prompts,
            service,
            f"{journal_root}/{uuid.uuid4().hex}",
            ledger_path,
            tasks,
            calls_per_task,
        )

        listing_outcomes = salted_join(
            prompts.drop("prompt"),
            _read_prompt_outcomes(spark, ledger_path),
            "prompt_key",
            "uid",
        )
        new_replies = listing_outcomes.selectExpr(
            "xxhash64(uid, called_at) AS call_id", "uid", "called_at", "reply", "error"
        )
        run.write(
            "replies",
            new_replies.unionByName(existing_replies, allowMissingColumns=True),
        )
    return run.tables


def _read_prompt_outcomes(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return the latest call for each sent prompt, preferring usable replies, with the total ``attempts``."""
    if files.exists(spark, ledger_path):
        calls = spark.read.schema(CALL_SCHEMA).parquet(ledger_path)
    else:
        calls = create_local_dataframe(spark, [], CALL_SCHEMA)
    flagged_calls = calls.withColumns(
        {"usable": enrichment.is_usable_reply(), "attempts": F.lit(1)}
    )
    return latest(
        flagged_calls, "prompt_key", ("usable", "called_at"), attempts=F.sum("attempts")
    )


def _get_pending_prompts(prompts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return distinct prompts that have no usable reply, each with the idempotency key for its next attempt."""
    return (
        prompts.dropDuplicates(["prompt_key"])
        .join(outcomes, "prompt_key", "left")
        .filter("usable IS NOT TRUE")
        .selectExpr(
            "prompt_key",
            "prompt",
            "attempts",
            "prompt_key || '-' || coalesce(attempts + 1, 1) AS call_key",
        )
    )


def _send_prompts(
    prompts: DataFrame,
    service: RatingService,
    journal_dir: str,
    ledger_path: str,
    tasks: int,
    calls_per_task: int,
) -> None:
    num_batches = math.ceil(prompts.count() / _CALLS_PER_BATCH)
    if not num_batches:
        return
    journal = CallJournal(files.uri(prompts.sparkSession, journal_dir))
    batched_prompts = prompts.withColumn(
        "lot", F.pmod(F.xxhash64("prompt_key"), F.lit(num_batches))
    ).repartition(tasks, "lot")
    _commit_journal(
        enrichment.call_service(batched_prompts, service, journal, calls_per_task),
        journal_dir,
        ledger_path,
    )
    if journal.is_halted():
        raise ServiceDownError(
            f"The service answered none of many calls in a row; the errors are in {ledger_path}."
        )


def _recover_interrupted_runs(
    spark: SparkSession, journal_root: str, ledger_path: str
) -> None:
    for run_id in files.names(spark, f"{journal_root}/*"):
        journal_dir = f"{journal_root}/{run_id}"
        if not files.exists(spark, f"{journal_dir}/{_COMMIT_MARKER}"):
            _commit_journal(
                read_recorded_calls(spark, journal_dir), journal_dir, ledger_path
            )


def _commit_journal(calls: DataFrame, journal_dir: str, ledger_path: str) -> None:
    """Append calls to the ledger and mark the journal committed, so later runs read only the compacted files."""
    calls.write.mode("append").parquet(ledger_path)
    files.publish_json(
        calls.sparkSession, f"{journal_dir}/{_COMMIT_MARKER}", {"ledger": ledger_path}
    )
