"""Connected components by iterative graph contraction, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeband.session import staged


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the edge list ``(a, b)``, ignoring self-loops.

    A component's id is one of its nodes. Each iteration maps every node to the lowest-hashing node among itself and its
    neighbours, so even a chain of increasing ids shrinks by a constant factor. Each iteration is materialized to shared
    storage, which truncates the lineage and lets adaptive query execution split joins skewed by a high-degree node.
    """
    mappings = []
    remaining_df = _stage_edges(edges_df)
    while not remaining_df.isEmpty():
        # Use each hash order twice: a star whose centre does not hash lowest needs two iterations to contract.
        rank = F.xxhash64("neighbour", F.lit(len(mappings) // 2))
        endpoints_df = remaining_df.select(
            F.explode(F.array("a", "b")).alias("node"), F.array("a", "b").alias("both")
        )
        neighbours_by_node = endpoints_df.select(
            "node", F.explode("both").alias("neighbour")
        ).groupBy("node")
        mappings.append(
            staged(
                neighbours_by_node.agg(F.min_by("neighbour", rank).alias("component"))
            )
        )
        remaining_df = _stage_edges(
            relabel(relabel(remaining_df, "a", mappings[-1]), "b", mappings[-1])
        )

    components_df = (
        mappings.pop() if mappings else remaining_df.toDF("node", "component")
    )
    for mapping_df in reversed(mappings):
        components_df = staged(relabel(mapping_df, "component", components_df))
    return components_df


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Unmatched nodes keep their own id."""
    joined_df = df.join(components_df.toDF(column, "relabelled"), column, "left")
    return joined_df.withColumn(column, F.coalesce("relabelled", column)).select(
        *df.columns
    )


def _stage_edges(edges_df: DataFrame) -> DataFrame:
    return staged(
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
