"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source queues its documents in a seeded random order, once per allowed epoch. An entry's virtual finish time is
the source's cumulative word count, including that entry, divided by the source's target. Entries are bucketed into
ranges, sorted by finish time and truncated at the budget. Since each source is served in queue order, truncation
reduces to one cutoff per source, so texts are never shuffled: a document's copy count comes from comparing its seeded
hash (``draw``) with that cutoff.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeband.llm.frames import unique_column_name
from homeband.operators.joins import join_dimension
from homeband.session import staged

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROWS_PER_RANGE = 100_000
_RANGES_PER_PARTITION = 16


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: ``marks`` has one cutoff row per source, ``schedule`` one row per queue entry within the budget.

    Methods expect the documents the plan was built from. Extra columns pass through, unless an output
    column of the same name overwrites them.
    """

    marks: DataFrame
    schedule: DataFrame
    seed: int

    def shares(self, docs: DataFrame) -> DataFrame:
        """Add ``size`` (word count), ``source_size``, ``target``, ``copies`` and ``taken`` (words sampled)."""
        prefix = unique_column_name(docs, "mix_")
        cutoffs = self.marks.toDF(*(prefix + name for name in self.marks.columns))
        keyed = docs.withColumns(
            {f"{prefix}queue": _source_key(), f"{prefix}draw": _draw(self.seed)}
        )
        num_copies = F.col(f"{prefix}last_epoch") + (
            F.col(f"{prefix}draw") <= F.col(f"{prefix}last_draw")
        ).cast("int")
        columns = {
            "size": _word_count(),
            "source_size": F.col(f"{prefix}source_size"),
            "target": F.col(f"{prefix}target"),
            "copies": F.coalesce(
                F.when(F.col("text").rlike(_WORD_PATTERN), num_copies), F.lit(0)
            ),
        }
        joined = join_dimension(
            keyed, cutoffs, f"{prefix}queue", f"{prefix}draw"
        ).withColumns(columns)
        return joined.withColumn("taken", F.col("size") * F.col("copies")).drop(
            f"{prefix}draw", *cutoffs.columns
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the unordered mixed corpus, with the columns of ``docs`` and one row per sampled copy."""
        rows = docs.select("doc_id", "text", "source", F.struct("*").alias("whole"))
        return self.shares(rows).select(F.inline(F.array_repeat("whole", "copies")))

    def in_order(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus sorted by ``position`` (word offset). Every prefix approximates the weights."""
        rows = docs.select(
            _source_key().alias("queue"),
            _draw(self.seed).alias("draw"),
            F.struct("*").alias("whole"),
        )
        ordered = rows.join(self.schedule, ["queue", "draw"]).orderBy("position")
        return ordered.select(
            F.col("whole").withField("position", F.col("position")).alias("whole")
        ).select("whole.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 42,
) -> MixPlan:
    """Allocate ``budget`` words, by default the total word count, across the sources of ``docs``.

    ``weights`` has columns ``source`` and ``weight``; weights of duplicate sources are summed. Targets are capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. Documents are never split, so the
    mix stays within the budget and a source misses its target by about one document. The result is deterministic for
    the same rows and seed, regardless of row order or partitioning.

    A null source or ``doc_id`` is treated as a regular value. Sources without a positive weight, and null, empty or
    blank texts, are never sampled. Rows with the same id, text and source share a queue entry and get the same number
    of copies. Ties in finish time are broken by source order. A very long text is still a single entry. Empty input
    produces an empty mix.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "max_epochs must be at least 1, and the budget must not be negative."
        )
    keyed = docs.select(
        _source_key().alias("queue"),
        _draw(seed).alias("draw"),
        _word_count().alias("size"),
    )
    entries = staged(keyed.groupBy("queue", "draw").agg(F.sum("size").alias("size")))
    weights_by_source = weights.filter("weight > 0").groupBy(
        _source_key().alias("queue")
    )
    sources = staged(
        entries.groupBy("queue")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("entries"))
        .join(
            weights_by_source.agg(
                F.sum(F.col("weight").cast("decimal(28, 12)")).alias("weight")
            ),
            "queue",
            "left",
        )
    )
    num_words, num_entries = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("entries")).first()
    )
    budget = num_words if budget is None else budget
    targets = _allocate_budget(sources, budget, max_epochs)

    num_ranges = _range_count(docs, num_entries * max_epochs)
    queued = join_dimension(
        entries.filter("size > 0"),
        targets.filter("target > 0"),
        "queue",
        "draw",
        "inner",
    )
    schedule = _truncate_to_budget(
        _schedule_epochs(queued, max_epochs, num_ranges), budget, num_ranges
    )
    last_entries = schedule.groupBy("queue").agg(
        F.max(F.struct("epoch", "draw")).alias("last")
    )
    cutoffs = last_entries.selectExpr(
        "queue", "last.epoch AS last_epoch", "last.draw AS last_draw"
    )
    return MixPlan(staged(targets.join(cutoffs, "queue", "left")), schedule, seed)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumn("queue", _source_key())
        .repartitionByRange("queue")
    )
    sources = staged(
        sources.withColumns({"range": F.spark_partition_id(), "size": F.lit(1)})
    )
    ranked = _running_total(sources, _range_offsets(sources, []), [], ["queue"])
    weight_index = ((F.col("through") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def _source_key() -> Column:
    """Return a non-null source key that sorts by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _allocate_budget(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    cap = F.col("source_size") * max_epochs
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    level = 0.0
    while True:
        capped = cap <= weight * level
        used, active_weight = sources.agg(
            F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        next_level = (
            (budget - (used or 0)) / float(active_weight) if active_weight else level
        )
        if next_level <= level:
            return sources.select(
                "queue", "source_size", F.least(cap, weight * level).alias("target")
            )
        level = next_level


def _range_count(df: DataFrame, num_rows: int) -> int:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        _RANGES_PER_PARTITION * num_partitions, math.ceil(num_rows / _ROWS_PER_RANGE)
    )


def _schedule_epochs(entries: DataFrame, max_epochs: int, num_ranges: int) -> DataFrame:
    """Repeat each entry once per epoch and compute its virtual ``finish`` time.

    Hashes are uniform, so equal-width ranges split a skewed source evenly.
    """
    bucketed = entries.withColumn(
        "range", F.floor(F.col("draw") / (2.0**64 / num_ranges))
    )
    totals = staged(
        _running_total(
            bucketed, _range_offsets(bucketed, ["queue"]), ["queue"], ["draw"]
        ).drop("range")
    )
    finish_time = (F.col("epoch") * F.col("source_size") + F.col("through")) / F.col(
        "target"
    )
    exploded = totals.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    return exploded.select(
        "queue", "draw", "epoch", "size", finish_time.alias("finish")
    )


def _truncate_to_budget(entries: DataFrame, budget: int, num_ranges: int) -> DataFrame:
    """Keep the earliest-finishing entries that fit the budget. Ranges beyond the budget are never sorted."""
    bucketed = entries.withColumn("range", F.floor(-num_ranges / (1 + F.col("finish"))))
    offsets = staged(_range_offsets(bucketed, []).filter(F.col("before") < budget))
    pruned = bucketed.filter(
        F.col("range") <= F.lit(offsets.agg(F.max("range")).first()[0])
    )
    totals = _running_total(pruned, offsets, [], ["finish", "queue", "epoch", "draw"])
    position = (F.col("through") - F.col("size")).alias("position")
    return totals.filter(F.col("through") <= budget).select(
        "queue", "draw", "epoch", "finish", position
    )


def _range_offsets(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """For each ``range`` in a group, compute ``before``: the total ``size`` of the preceding ranges."""
    range_sizes = df.groupBy(*group_cols, "range").agg(F.sum("size").alias("size"))
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("range")
    )
    return range_sizes.select(
        *group_cols, "range", (cumulative_size - F.col("size")).alias("before")
    )


def _running_total(
    df: DataFrame, offsets: DataFrame, group_cols: list[str], order: list[str]
) -> DataFrame:
    """Add ``through``, the inclusive running total of ``size`` per group, limiting each window to one range."""
    window = (
        Window.partitionBy(*group_cols, "range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = df.join(offsets, [*group_cols, "range"])
    return joined.withColumn(
        "through", F.col("before") + F.sum("size").over(window)
    ).drop("before")
