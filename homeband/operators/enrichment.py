"""Rate listing descriptions with an external LLM service: build prompts, make calls and parse replies."""

from collections import deque
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.functions.json_values import json_number, parse_strict_object
from homeband.operators.revisions import latest
from homeband.sources.call_journal import CALL_SCHEMA, CallJournal, calls_to_arrow

SCORE_KEYS = ("sentiment", "luxury_score", "appeal")
REPLY_SCORES = tuple(f"reply_{key}" for key in SCORE_KEYS)

EXCERPT_LENGTH = 1000
PROMPT_PREFIX = (
    "Rate the home for sale that is described below. Answer with only a JSON object that has the keys "
    '"sentiment" (its tone, a number from -1.0 to 1.0), "luxury_score" (how upscale it sounds, an integer '
    'from 0 to 10) and "appeal" (how well it would draw buyers, an integer from 0 to 10).\n\nDescription: '
)
PROMPT_SUFFIX = "\n\nJSON:"

OUTAGE_FAILURE_THRESHOLD = 50

# Takes a prompt and an idempotency key, and returns the reply.
RatingService = Callable[[str, str], str]


def build_rating_prompts(listings_df: DataFrame) -> DataFrame:
    """Build a prompt for each listing. Descriptions are truncated because services bill by length."""
    description = F.coalesce("description", F.lit(""))
    excerpt = F.substring(description, 1, EXCERPT_LENGTH)
    return listings_df.select(
        "uid",
        excerpt.alias("excerpt"),
        (F.length(description) > EXCERPT_LENGTH).alias("truncated"),
        F.concat(F.lit(PROMPT_PREFIX), excerpt, F.lit(PROMPT_SUFFIX)).alias("prompt"),
    )


def is_usable_reply() -> Column:
    """Check whether ``reply`` is exactly one strict JSON object."""
    return parse_strict_object("reply", SCORE_KEYS).isNotNull()


def with_reply_scores(replies_df: DataFrame) -> DataFrame:
    """Add ``usable`` and the three scores. Numbers are kept, missing keys default to 0, and anything else is null."""

    def parse_score(key: str) -> Column:
        return F.when(F.expr(f"usable AND _body.{key} IS NULL"), 0.0).otherwise(
            json_number(f"_body.{key}")
        )

    return (
        replies_df.withColumn("_body", parse_strict_object("reply", SCORE_KEYS))
        .withColumn("usable", F.col("_body").isNotNull())
        .withColumns(
            {name: parse_score(key) for name, key in zip(REPLY_SCORES, SCORE_KEYS)}
        )
        .drop("_body")
    )


def with_ratings(listings_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Add the scores from each listing's latest usable reply, or nulls if there is none."""
    order_cols = ("usable", "called_at", "call_id")
    ratings_df = latest(
        with_reply_scores(replies_df).select("uid", *order_cols, *REPLY_SCORES),
        "uid",
        order_cols,
    )
    return listings_df.join(ratings_df.drop(*order_cols), "uid", "left")


def get_unrated_listings(listings_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Return listings that have no usable reply, with their ``attempts`` and ``last_called_at``."""
    call_stats_df = replies_df.groupBy("uid").agg(
        F.count("*").alias("attempts"),
        F.max("called_at").alias("last_called_at"),
        F.bool_or(is_usable_reply()).alias("_rated"),
    )
    joined_df = listings_df.join(call_stats_df, "uid", "left").fillna(
        {"attempts": 0, "_rated": False}
    )
    return joined_df.filter(~F.col("_rated")).drop("_rated")


def call_service(
    prompts_df: DataFrame,
    service: RatingService,
    journal: CallJournal,
    concurrency: int,
) -> DataFrame:
    """Call ``service`` for each row of ``lot``, ``prompt_key``, ``call_key``, ``prompt`` and prior ``attempts``.

    Each task makes up to ``concurrency`` parallel calls and writes their replies or errors to ``journal`` before
    continuing. Journaled prompts are skipped, so recomputing the result does not repeat calls. Too many consecutive
    first-attempt failures trip a circuit breaker that halts the journal and stops every task.
    """

    def send_prompt(row: dict) -> dict:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        record = {
            "prompt_key": row["prompt_key"],
            "called_at": now.isoformat(timespec="microseconds"),
        }
        try:
            return {**record, "reply": service(row["prompt"], row["call_key"])}
        except Exception as exc:
            return {**record, "error": f"{type(exc).__name__}: {exc}"}

    def process_group(table: pa.Table) -> pa.Table:
        lot_id = table["lot"][0].as_py()
        consecutive_failures = 0
        results, write_results = journal.read(lot_id), journal.writer(lot_id)
        processed_keys = {result["prompt_key"] for result in results}
        pending = [
            row for row in table.to_pylist() if row["prompt_key"] not in processed_keys
        ]
        with ThreadPoolExecutor(concurrency) as pool:
            while pending and not journal.is_halted():
                batch, pending = pending[:concurrency], pending[concurrency:]
                batch_results = _map_concurrently(pool, send_prompt, batch)
                write_results(batch_results)
                results += batch_results
                for row, result in zip(batch, batch_results):
                    consecutive_failures = (
                        consecutive_failures + (row["attempts"] is None)
                        if "error" in result
                        else 0
                    )
                if consecutive_failures >= OUTAGE_FAILURE_THRESHOLD:
                    journal.halt()
        return calls_to_arrow(results)

    return prompts_df.groupBy("lot").applyInArrow(process_group, CALL_SCHEMA)


def _map_concurrently(
    pool: ThreadPoolExecutor, func: Callable[[dict], dict], rows: list[dict]
) -> list[dict]:
    """Like ``pool.map``, but each worker starts another only if rows are queued, so fast calls avoid thread handoff."""
    queue = deque(enumerate(rows))
    results = [None] * len(rows)

    def drain_queue() -> None:
        future = pool.submit(drain_queue) if len(queue) > 1 else None
        with suppress(IndexError):
            while True:
                index, row = queue.popleft()
                results[index] = func(row)
        if future and not future.cancel():
            future.result()

    drain_queue()
    return results
