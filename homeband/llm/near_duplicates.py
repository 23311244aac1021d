"""Find near-duplicate groups with an inverted-index join on MinHash signature coordinates.

1. Documents with the same shingle set are deduplicated into one node, so exact copies add no further work.
2. Nodes are indexed by their (coordinate, value) pairs. Two signatures with enough collisions must share one of their
   rarest pairs, so prefix filtering keeps only those and skips the long posting lists of common lines and passages.
3. Collisions are counted within the posting lists. Texts are read again only for nodes that reach the collision
   threshold with another node, or whose lists are too long to search.
4. Each list is compared against one pivot, and candidate pairs are verified on their full shingle sets. This merges a
   group of near duplicates in linear work, regardless of its size.
5. An exact pass handles the remainder, skipping lists and pairs that are already connected. Nodes that still collide
   across components are compared only if they also share a shingle rare enough to allow the required overlap, which
   avoids comparing a large group's near misses with its members. They are compared against pivots again, and then in
   tiles of bounded size.

Posting lists are partially aggregated within each task. The aggregates are materialized before being joined back, so
adaptive query execution can split a join that is skewed by a hot list or pivot.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.llm.components import connected_components, relabel
from homeband.llm.frames import broadcast_if_small, unique_column_name
from homeband.llm.shingles import SKETCH_BITS, SimilarityConfig
from homeband.session import releasing_scratch, staged

TILE_NODES = 1024

_PAIR_COLUMNS = ("left_node", "right_node", "left_component", "right_component")


@dataclass(frozen=True)
class DuplicateGroups:
    """Near-duplicate group assignments. ``rows`` has one row per input row, keyed by ``doc_id`` and ``text_key``."""

    rows: DataFrame

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (ids match)."""
        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return self.rows.select(
            "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
        )

    def survivors(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the full row with the smallest id per group. Ties are broken by text hash."""
        keep = F.col("doc_id").eqNullSafe(F.col("component_id")) & (
            F.col("text_key") == F.col("component_key")
        )
        key_stats = self.rows.groupBy("doc_id", "text_key").agg(
            F.bool_or(keep).alias("stays"), F.count("*").alias("n")
        )
        duplicates = staged(key_stats.filter("NOT stays OR n > 1"))
        unique_docs = _join_on_row_key(docs, duplicates, "left_anti")
        if duplicates.filter("stays").isEmpty():
            return unique_docs
        key = unique_column_name(docs, "text_key")
        repeated = _join_on_row_key(
            docs, duplicates.filter("stays"), "left_semi"
        ).withColumn(key, F.xxhash64("text"))
        return unique_docs.union(repeated.dropDuplicates(["doc_id", key]).drop(key))


def find_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_nodes: int = TILE_NODES,
) -> DuplicateGroups:
    """Group documents into connected components of similar texts. Full texts are compared, regardless of length.

    Null, empty or blank texts match nothing. Rows are matched on text only: duplicate rows each get an output row,
    sharing an id does not link rows, and a null id sorts last in its group. Other columns are ignored. Empty input
    produces no groups.
    """
    hashed = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        config.signature(F.col("text")).alias("s"),
    )
    with releasing_scratch(docs.sparkSession) as keep:
        rows = staged(hashed.select("doc_id", "text_key", "s.*"))
        nodes = staged(_deduplicate_shingle_sets(rows))
        prefixes = _signature_prefixes(nodes, config.least_collisions)
        singletons = nodes.drop("minima", "fingerprint").withColumn(
            "component", F.col("node")
        )
        members = _find_colliding_members(prefixes, singletons, config, tile_nodes)
        postings = staged(prefixes.join(members, "node", "left_semi"))
        sets = staged(_compute_shingle_sets(docs, members, config))
        members = _merge_components(
            members, _pivot_pairs(postings, members, config), sets, config
        )

        remaining = _shingle_prefixes(
            _find_colliding_members(postings, members, config, tile_nodes), sets, config
        )
        members = _merge_components(
            members, _pivot_pairs(remaining, members, config), sets, config
        )
        entries = _prune_postings(remaining, members, config)
        members = _merge_components(
            members, _tile_pairs(entries, config, tile_nodes), sets, config
        )
        return DuplicateGroups(keep(_assign_group_ids(rows, nodes, members)))


def _canonical_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")


def _deduplicate_shingle_sets(rows: DataFrame) -> DataFrame:
    """Keep the canonical row for each distinct shingle set and assign it a ``node`` id."""
    first = F.min(
        F.struct(_canonical_sort_key().alias("row"), "n_shingles", "minima", "sketch")
    ).alias("first")
    distinct = (
        rows.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(first)
        .select("fingerprint", "first.*")
    )
    flattened = distinct.select("*", "row.doc_id", "row.text_key").drop("row")
    return flattened.withColumn("node", F.monotonically_increasing_id())


def _signature_prefixes(nodes: DataFrame, min_collisions: int) -> DataFrame:
    """Return postings (``node``, ``list``) for the rarest (coordinate, value) pairs each node shares with another."""
    pairs = nodes.select("node", F.posexplode("minima"))
    postings = pairs.select(
        "node", F.expr("shiftleft(cast(pos AS bigint), 32) + col").alias("list")
    )
    shared_lists = staged(postings.groupBy("list").count().filter("count > 1"))
    ranked = _rank_posting_lists(postings.join(shared_lists, "list"))
    return staged(
        ranked.select(
            "node",
            "centrality",
            F.explode(_prefix(F.lit(min_collisions))).alias("list"),
        )
    )


def _shingle_prefixes(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return postings for the rarest shingles each member shares with other components.

    A posting's ``reach`` is an upper bound on the overlap of two nodes that share no rarer shingle.
    """
    joined = staged(sets.join(members.select("node", "component"), "node"))
    postings = joined.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("list"),
    )
    numerator, denominator = config.ratio
    min_overlap = F.expr(f"(size * {numerator}L + {denominator - 1}) DIV {denominator}")
    prefixes = _rank_posting_lists(
        postings.join(_find_cross_component_lists(postings), "list"), "size"
    ).select(
        "node",
        F.expr("centrality / size AS centrality"),
        F.size("rarest_first").alias("shared"),
        F.posexplode(_prefix(min_overlap)),
    )
    return staged(
        prefixes.selectExpr(
            "node", "centrality", "col AS list", "shared - pos AS reach"
        )
    )


def _rank_posting_lists(postings: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each node's posting lists into ``rarest_first`` and sum their scaled log lengths as ``centrality``."""
    return postings.groupBy("node", *extra_cols).agg(
        F.sort_array(F.collect_list(F.struct("count", "list")))["list"].alias(
            "rarest_first"
        ),
        F.sum(F.floor(F.log("count") * 1000)).alias("centrality"),
    )


def _prefix(min_overlap: Column) -> Column:
    """Return the prefix that must contain the rarest shared list of two nodes with ``min_overlap`` lists in common."""
    return F.slice(
        "rarest_first",
        1,
        F.greatest(F.size("rarest_first") - min_overlap + 1, F.lit(0)).cast("int"),
    )


def _compute_shingle_sets(
    docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    lookup = broadcast_if_small(
        members.selectExpr("node", "doc_id AS wanted_id", "text_key")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (
        F.xxhash64("text") == F.col("text_key")
    )
    texts = (
        docs.select("doc_id", "text")
        .join(lookup, join_condition)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return texts.select("node", config.shingles(F.col("text")).alias("shingles"))


def _prefix_columns(
    df: DataFrame, side: str, join_keys: tuple[str, ...] = ()
) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"{side}_{name}" for name in df.columns)
    )


def _has_min_collisions(config: SimilarityConfig) -> Column:
    """Check whether two sketches match in enough coordinates. Chance matches on so few bits only add candidates."""
    mismatches = F.lit(0)
    for start in range(0, config.coordinates // 64 * SKETCH_BITS, SKETCH_BITS):
        planes = (
            f"(left_sketch[{plane}] ^ right_sketch[{plane}])"
            for plane in range(start, start + SKETCH_BITS)
        )
        mismatches += F.bit_count(F.expr(" | ".join(planes)))
    return mismatches <= config.coordinates - config.least_collisions


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, config: SimilarityConfig
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their ``overlap`` and the sum of their sizes."""
    numerator, denominator = config.ratio
    return (
        overlap.cast("long") * (numerator + denominator)
        >= total_size.cast("long") * numerator
    )


def _pivot_pairs(
    postings: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each node with the pivots of its posting lists, keeping cross-component pairs with enough collisions.

    A list's pivot is its most central node, which is the most likely to match the others. The lists of a group
    usually share the same pivot.
    """
    pivot = F.max(F.struct("centrality", "node"))["node"].alias("right_node")
    pivots = staged(
        postings.groupBy("list")
        .agg(pivot, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    raw_pairs = postings.join(pivots, "list").selectExpr(
        "node AS left_node", "right_node"
    )
    pairs = raw_pairs.filter("left_node <> right_node").distinct()
    joined = pairs.join(_prefix_columns(members, "left"), "left_node").join(
        _prefix_columns(members, "right"), "right_node"
    )
    return (
        joined.filter("left_component <> right_component")
        .filter(_has_min_collisions(config))
        .select(*_PAIR_COLUMNS)
    )


def _merge_components(
    members: DataFrame, pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs on their full shingle sets and return ``members`` with the matching components merged."""
    joined = pairs.join(_prefix_columns(sets, "left"), "left_node").join(
        _prefix_columns(sets, "right"), "right_node"
    )
    overlap = F.size(F.array_intersect("left_shingles", "right_shingles"))
    edges = joined.filter(
        _meets_jaccard_threshold(
            overlap, F.size("left_shingles") + F.size("right_shingles"), config
        )
    )
    components = connected_components(
        edges.selectExpr("left_component AS a", "right_component AS b")
    )
    return (
        members
        if components.isEmpty()
        else staged(relabel(members, "component", components))
    )


def _find_colliding_members(
    postings: DataFrame, members: DataFrame, config: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Return members that have enough collisions with a node of another component in a shared posting list.

    The semi join stops at the first match and materializes no pairs. Lists longer than a tile are not searched: all
    their members are kept as candidates for later steps to verify.
    """
    entries = postings.select("node", "list").join(
        members.select("node", "component", "sketch"), "node"
    )
    candidates = staged(entries.join(_find_cross_component_lists(entries), "list"))
    left, right = (
        _prefix_columns(candidates.filter(F.col("count") <= tile_nodes), side)
        for side in ("left", "right")
    )
    is_match = F.expr(
        "left_list = right_list AND left_component <> right_component"
    ) & _has_min_collisions(config)
    unchecked_nodes = candidates.filter(F.col("count") > tile_nodes).select("node")
    candidate_nodes = unchecked_nodes.union(
        left.join(right, is_match, "left_semi").select("left_node")
    )
    return staged(members.join(candidate_nodes.distinct(), "node", "left_semi"))


def _find_cross_component_lists(postings: DataFrame) -> DataFrame:
    """Return each posting ``list`` that spans multiple components, with its member ``count``."""
    is_shared = (F.min("component") < F.max("component")).alias("several")
    return staged(
        postings.groupBy("list")
        .agg(F.count("*").alias("count"), is_shared)
        .filter("several")
        .drop("several")
    )


def _prune_postings(
    postings: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep postings that could match the smallest set in a cross-component list.

    ``main`` flags postings in the list's most frequent component.
    """
    entries = postings.join(members.drop("doc_id", "text_key"), "node")
    groups = entries.groupBy("list", "component").agg(
        F.count("*").alias("n"), F.min("n_shingles").alias("smallest")
    )
    list_stats = groups.groupBy("list").agg(
        F.count("*").alias("components"),
        F.min("smallest").alias("smallest"),
        F.max(F.struct("n", "component"))["component"].alias("commonest"),
    )
    candidates = entries.join(staged(list_stats.filter("components > 1")), "list")
    pruned = candidates.filter(
        _meets_jaccard_threshold(
            F.col("reach"), F.col("n_shingles") + F.col("smallest"), config
        )
    )
    return staged(pruned.selectExpr(*entries.columns, "component = commonest AS main"))


def _tile_pairs(
    entries: DataFrame, config: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Generate candidate pairs by joining each list with its entries outside the main component, tile by tile."""
    block_counts = entries.groupBy("list").agg(
        F.ceil(F.count("*") / tile_nodes).alias("rows"),
        F.ceil(F.count_if(~F.col("main")) / tile_nodes).alias("columns"),
    )
    tiled = entries.join(staged(block_counts.filter("columns > 0")), "list")
    tile_keys = ("list", "row", "column")

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        bucketed = df.withColumn(
            hash_axis, F.pmod(F.xxhash64("node"), F.col(f"{hash_axis}s"))
        )
        return bucketed.withColumn(
            replicate_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)),
        )

    left = _prefix_columns(assign_tiles(tiled, "row", "column"), "left", tile_keys)
    right = _prefix_columns(
        assign_tiles(tiled.filter("NOT main"), "column", "row"), "right", tile_keys
    )
    is_ordered = F.col("left_main") | (
        F.col("left_component") < F.col("right_component")
    )
    total_size = F.col("left_n_shingles") + F.col("right_n_shingles")
    is_candidate = (
        is_ordered
        & _meets_jaccard_threshold(
            F.least("left_reach", "right_reach"), total_size, config
        )
        & _has_min_collisions(config)
    )
    return (
        left.join(right, list(tile_keys))
        .filter(is_candidate)
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _assign_group_ids(
    rows: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Label every row with the id and text key of its group's canonical row."""
    labels = staged(
        members.groupBy("component").agg(F.min(_canonical_sort_key()).alias("leader"))
    )
    node_labels = members.select("node", "component").join(labels, "component")
    label = F.coalesce("leader", _canonical_sort_key())
    fingerprint_labels = nodes.join(node_labels, "node", "left").select(
        "fingerprint", label.alias("leader")
    )
    return rows.join(fingerprint_labels, "fingerprint", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        label.doc_id.alias("component_id"),
        label.text_key.alias("component_key"),
    )


def _join_on_row_key(docs: DataFrame, row_keys: DataFrame, how: str) -> DataFrame:
    prefix = unique_column_name(docs, "listed_")
    lookup = broadcast_if_small(
        row_keys.select("doc_id", "text_key").toDF(f"{prefix}id", f"{prefix}key")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(f"{prefix}id")) & (
        F.xxhash64("text") == F.col(f"{prefix}key")
    )
    return docs.join(lookup, join_condition, how)
