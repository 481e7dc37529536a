"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zellige.operators.joins import lookup_join
from zellige.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `doc_id, component_id` for each id in a two-column edge list, except each component's minimum id.

    The iteration count is logarithmic in component size, and no step increases the number of edges.
    """
    oriented_edges = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = materialize(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("doc_id", "component_id")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS inner"))
        .filter("inner")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize(
        edges.groupBy(F.col("high").alias("node"))
        .agg(F.min("low"))
        .toDF("low", "lowest")
    )
    return materialize(
        lookup_join(edges, min_neighbours, ["low"]).select(
            "high", F.coalesce("lowest", "low").alias("low")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    updated_edges = lookup_join(edges, min_neighbours, ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )
    return materialize(updated_edges.distinct())
