"""Pack pieces into sequences with an island-model grouping genetic algorithm (Falkenauer, 1996).

Pieces are randomly partitioned into shards of bounded size. Each shard has several islands, each stored as a row and
evolved in a Spark task: crossover injects well-filled bins of one parent into the other, drops bins that would then
duplicate a piece, and reinserts the displaced pieces by best fit. Between epochs, a shuffle migrates each island's best
packing to the next island in its ring. The search uses only lengths; the pieces are shuffled once, at the end.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeband.llm.batches import sizes_to_offsets
from homeband.session import staged

_ISLAND_SCHEMA = (
    "shard bigint, island int, lengths array<int>, population array<binary>, bins int"
)
_INJECTED_BINS = 4
_EMPTIED_BINS = 8
_ORDER_NOISE = 0.02


@dataclass(frozen=True)
class Evolution:
    """Search settings. Each island generates ``children`` offspring per epoch, stopping early at a proven optimum."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 40
    seed: int = 42

    def __post_init__(self):
        if min(self.shard_pieces, self.islands, self.epochs) < 1 or self.population < 2:
            raise ValueError(
                "The search needs a piece per shard, an island, an epoch and two packings to cross."
            )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, evolution: Evolution = Evolution()
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and ``offset`` for its ``length`` tokens.

    Sequences hold at most ``capacity`` tokens without gaps, and no shard uses more sequences than best-fit decreasing
    would. Rows whose length is null, below 1 or above the capacity cannot be placed and get nulls. Duplicate rows are
    placed independently, and pieces of equal length are assigned in read order. Other columns, including nulls, pass
    through unless an output column of the same name overwrites them. Empty input produces empty output.
    """
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .cast("int")
        .alias("length")
    )
    rows = staged(
        pieces.select(
            length,
            F.monotonically_increasing_id().alias("row"),
            F.struct("*").alias("whole"),
        )
    )
    shards = max(1, math.ceil(rows.count() / evolution.shard_pieces))
    rows = rows.withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(evolution.seed), "row"), F.lit(shards))
    )

    members = F.sort_array(
        F.collect_list(F.struct((-F.col("length")).alias("rank"), "row", "length"))
    )
    by_shard = staged(
        rows.filter("length IS NOT NULL").groupBy("shard").agg(members.alias("members"))
    )
    best = _search_best_packings(
        by_shard.select("shard", F.col("members.length").alias("lengths")),
        shards,
        capacity,
        evolution,
    )
    packings = by_shard.join(best, "shard").select(
        "shard", "members.row", "members.length", "packing"
    )
    placements = packings.mapInArrow(
        partial(_compute_placements, shards),
        "row bigint, sequence_id bigint, offset bigint",
    )

    record = (
        F.col("whole")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        rows.join(placements.hint("shuffle_hash"), "row", "left")
        .select(record.alias("whole"))
        .select("whole.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    assigned = packed.filter("sequence_id IS NOT NULL")
    sequences = assigned.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    return sequences.select(
        "sequence_id",
        "length",
        ids,
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _search_best_packings(
    lengths: DataFrame, shards: int, capacity: int, evolution: Evolution
) -> DataFrame:
    """Return the best ``packing`` for each ``shard`` across all its islands."""
    num_tasks = min(
        shards * evolution.islands,
        int(lengths.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    islands = lengths.withColumn(
        "island", F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1)))
    )
    islands = islands.withColumn(
        "population", F.array().cast("array<binary>")
    ).repartition(num_tasks, "shard", "island")
    for epoch in range(evolution.epochs):
        if epoch:
            islands = _migrate(islands, evolution.islands, num_tasks)
        islands = islands.mapInArrow(
            partial(_evolve, capacity, evolution, epoch), _ISLAND_SCHEMA
        )
    rank = F.row_number().over(Window.partitionBy("shard").orderBy("bins", "island"))
    elites = islands.select(
        "shard", "island", "bins", F.col("population")[0].alias("packing")
    )
    return elites.withColumn("rank", rank).filter("rank = 1").select("shard", "packing")


def _migrate(islands: DataFrame, num_islands: int, num_tasks: int) -> DataFrame:
    """Copy each island's best packing into the population of the next island in the ring."""
    current_state = F.struct("island", "lengths", "population")
    migrant = F.struct(
        ((F.col("island") + 1) % num_islands).alias("island"),
        F.lit(None).cast("array<int>").alias("lengths"),
        F.slice("population", 1, 1).alias("population"),
    )
    shuffled = islands.select(
        "shard", F.inline(F.array(current_state, migrant))
    ).repartition(num_tasks, "shard", "island")
    return shuffled.groupBy("shard", "island").agg(
        F.first("lengths", ignorenulls=True).alias("lengths"),
        F.sort_array(F.flatten(F.collect_list("population"))).alias("population"),
    )


def _evolve(
    capacity: int, evolution: Evolution, epoch: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(batch.num_rows):
            row = batch.slice(index, 1)
            rng = np.random.default_rng(
                [
                    evolution.seed,
                    row["shard"][0].as_py(),
                    row["island"][0].as_py(),
                    epoch,
                ]
            )
            island = Island(row["lengths"][0].values.to_numpy(), capacity, rng)
            initial_population = [
                np.frombuffer(packing, np.int32)
                for packing in row["population"][0].as_py()
            ]
            ranked = island.evolve(
                initial_population, evolution.population, evolution.children
            )
            population = pa.array(
                [[packing.tobytes() for packing in ranked]], pa.list_(pa.binary())
            )
            evolved = row.select(["shard", "island", "lengths"]).append_column(
                "population", population
            )
            yield evolved.append_column(
                "bins", pa.array([ranked[0].max() + 1], pa.int32())
            )


def _compute_placements(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, row_ids, lengths, packing in zip(*batch.columns):
            bin_ids = np.frombuffer(packing.as_py(), np.int32).astype(np.int64)
            order = np.argsort(bin_ids, kind="stable")
            bin_ids = bin_ids[order]
            prefix_sums = sizes_to_offsets(lengths.values.to_numpy()[order])
            offset = prefix_sums[:-1] - prefix_sums[np.searchsorted(bin_ids, bin_ids)]
            sequence_id = bin_ids * shards + shard.as_py()
            yield pa.record_batch(
                {
                    "row": row_ids.values.take(order),
                    "sequence_id": sequence_id,
                    "offset": offset,
                }
            )


class Island:
    """Evolves packings for one shard. ``lengths`` must be descending; a packing maps each piece to a zero-based bin."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = self._lower_bound()

    def evolve(
        self, population: list[np.ndarray], max_size: int, num_children: int
    ) -> list[np.ndarray]:
        """Evolve ``population``, starting from scratch if empty, and return up to ``max_size`` packings, best first."""
        by_cost = {
            self.cost(packing): packing for packing in population or [self._founder(0)]
        }
        for _ in range(num_children):
            best_costs = sorted(by_cost)[:max_size]
            if best_costs[0][0] <= self.fewest_bins:
                break
            if len(best_costs) < max_size:
                child = self._founder(_ORDER_NOISE)
            else:
                parent, donor = (
                    by_cost[best_costs[rank]]
                    for rank in sorted(self.random.permutation(max_size)[:2])
                )
                child = (
                    self.crossover(parent, donor)
                    if self.random.random() < 0.5
                    else self.mutate(parent)
                )
            by_cost = {cost: by_cost[cost] for cost in best_costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:max_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by fewest bins, then by highest sum of squared loads, which favors emptying the least-filled bin."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject the fullest bins of ``donor`` into ``parent``, drop overlapping bins and reinsert displaced pieces."""
        loads = self._loads(donor)
        fullest_bins = np.argsort(self.random.random(len(loads)) - loads)[
            :_INJECTED_BINS
        ]
        injected = np.isin(donor, fullest_bins)
        displaced = np.isin(parent, parent[injected]) & ~injected
        return self._best_fit(
            np.where(injected, donor + parent.max() + 1, parent),
            np.flatnonzero(displaced),
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few random bins, favoring those with more free space, and reinsert their pieces."""
        free_space = self.capacity - self._loads(packing)
        emptied_bins = np.argsort(-free_space * self.random.random(len(free_space)))[
            :_EMPTIED_BINS
        ]
        return self._best_fit(
            packing,
            self._roughly_falling(np.flatnonzero(np.isin(packing, emptied_bins)), 0.2),
        )

    def _founder(self, noise: float) -> np.ndarray:
        all_pieces = np.arange(len(self.lengths))
        return self._best_fit(all_pieces, self._roughly_falling(all_pieces, noise))

    def _roughly_falling(self, pieces: np.ndarray, noise: float) -> np.ndarray:
        return pieces[
            np.argsort(
                -self.lengths[pieces] * self.random.normal(1, noise, len(pieces)),
                kind="stable",
            )
        ]

    def _best_fit(self, packing: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Remove ``pieces`` and reinsert each, in order, into the bin where it leaves the least free space."""
        retained_lengths = self.lengths.copy()
        retained_lengths[pieces] = 0
        loads = np.bincount(packing, retained_lengths).astype(np.int64)
        packing = (np.cumsum(loads > 0, dtype=np.int32) - 1)[packing]
        free_space = self.capacity - loads[loads > 0]
        usable = np.flatnonzero(
            free_space >= self.lengths[pieces].min(initial=self.capacity)
        )
        gaps = sorted(zip(free_space[usable].tolist(), usable.tolist()))
        num_bins = len(free_space)
        assignments = []
        for length in self.lengths[pieces].tolist():
            index = bisect_left(gaps, (length, 0))
            remaining, bin_id = (
                gaps.pop(index) if index < len(gaps) else (self.capacity, num_bins)
            )
            num_bins += bin_id == num_bins
            assignments.append(bin_id)
            if remaining > length:
                insort(gaps, (remaining - length, bin_id))
        packing[pieces] = assignments
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def _lower_bound(self) -> int:
        """Compute the Martello-Toth lower bound: one bin per large piece, plus bins for the small-piece overflow."""
        is_large = 2 * self.lengths > self.capacity
        gaps = self.capacity - self.lengths[is_large]
        small_lengths = self.lengths[~is_large]
        usable_space = (
            gaps.sum() - sizes_to_offsets(gaps)[np.searchsorted(gaps, small_lengths)]
        )
        return len(gaps) + math.ceil(
            (np.cumsum(small_lengths) - usable_space).max(initial=0) / self.capacity
        )
