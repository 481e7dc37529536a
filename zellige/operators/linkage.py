"""Record linkage: cluster rows that share blocking keys and are close in both date and amount.

To avoid pairwise row comparisons, dates and amounts are bucketed into a grid fine enough that all
rows in a cell match. Each cell is aggregated to its minimum and maximum amount per day, which is
enough to determine exactly whether two neighbouring cells contain a matching pair. The result is a
graph of cells whose size per block depends on the range of dates and amounts, not on the row count.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zellige.operators.impute import drop_incomplete
from zellige.operators.joins import lookup_join
from zellige.sources.scratch import materialize

# Bands are slightly narrower than the tolerance so that rounding cannot put non-matching amounts in
# the same cell. Matching rows can therefore be two bands apart. The (period, band) offsets cover only
# half of a cell's neighbours, since edges are undirected.
_BAND_SHRINK_FACTOR = 0.99
_NEIGHBOUR_OFFSETS = ((0, 1), (0, 2), (1, -2), (1, -1), (1, 0), (1, 1), (1, 2))


def cluster_near_duplicates(
    df: DataFrame,
    id_col: str,
    blocking_keys: Sequence[str],
    date: Column,
    amount_col: str,
    max_days: int,
    tolerance_divisor: int,
) -> DataFrame:
    """Add `cluster_id`, the minimum `id_col` among transitively matching rows, and `cluster_size`.

    Two rows match if their `blocking_keys` are equal and non-null, their dates are at most `max_days`
    apart, and their amounts are positive and differ by at most the larger amount divided by
    `tolerance_divisor`. `df` is scanned twice, so it should be materialized.
    """
    band_width = _BAND_SHRINK_FACTOR * math.log(
        tolerance_divisor / (tolerance_divisor - 1)
    )
    cell_keys = [*blocking_keys, "_period", "_band"]
    bucketed_df = df.withColumn("_day", F.unix_date(date)).withColumns(
        {
            "_period": F.floor(F.col("_day") / (max_days + 1)),
            "_band": F.floor(F.log(amount_col) / band_width),
        }
    )
    cells_df = materialize(
        _summarize_cells(
            drop_incomplete(bucketed_df, cell_keys), blocking_keys, id_col, amount_col
        )
    )
    components_df = _find_connected_components(
        _find_cell_edges(cells_df, max_days, tolerance_divisor)
    )

    clusters_df = cells_df.join(components_df, "node", "left").select(
        *cell_keys,
        F.coalesce("root", "node").alias("cluster_id"),
        F.coalesce("total", "size").alias("cluster_size"),
    )
    singleton_defaults = {
        "cluster_id": F.coalesce("cluster_id", id_col),
        "cluster_size": F.coalesce("cluster_size", F.lit(1)),
    }
    duplicate_clusters_df = materialize(clusters_df.filter("cluster_size > 1"))
    return (
        lookup_join(bucketed_df, duplicate_clusters_df, cell_keys)
        .withColumns(singleton_defaults)
        .drop("_day", "_period", "_band")
    )


def _summarize_cells(
    bucketed_df: DataFrame, blocking_keys: Sequence[str], id_col: str, amount_col: str
) -> DataFrame:
    """Aggregate each cell to its minimum ID (`node`), row count (`size`) and daily amount ranges (`days`).

    Single-row blocks are dropped, and the rest are assigned a compact `block_id`.
    """
    cell_keys = [*blocking_keys, "_period", "_band"]
    block_window = Window.partitionBy(*blocking_keys)
    return (
        bucketed_df.groupBy(*cell_keys, F.col("_day").alias("day"))
        .agg(
            F.min(id_col).alias("node"),
            F.count("*").alias("size"),
            F.min(amount_col).alias("low"),
            F.max(amount_col).alias("high"),
        )
        .repartition(*blocking_keys)
        .groupBy(cell_keys)
        .agg(
            F.min("node").alias("node"),
            F.sum("size").alias("size"),
            F.collect_list(F.struct("day", "low", "high")).alias("days"),
        )
        .withColumns(
            {
                "block_id": F.min("node").over(block_window),
                "block_size": F.sum("size").over(block_window),
            }
        )
        .filter("block_size > 1")
    )


def _find_cell_edges(
    cells_df: DataFrame, max_days: int, tolerance_divisor: int
) -> DataFrame:
    """Return the pairs of neighbouring cells connected by at least one matching pair of rows."""
    offsets = [
        F.struct(F.lit(period).alias("period"), F.lit(band).alias("band"))
        for period, band in _NEIGHBOUR_OFFSETS
    ]
    shifted_df = cells_df.withColumn("step", F.explode(F.array(offsets))).selectExpr(
        "block_id",
        "_period + step.period AS _period",
        "_band + step.band AS _band",
        "node AS other_node",
        "size AS other_size",
        "days AS other_days",
    )

    def is_match(left: Column, right: Column) -> Column:
        max_low = F.greatest(left["low"], right["low"])
        min_high = F.least(left["high"], right["high"])
        return (F.abs(left["day"] - right["day"]) <= max_days) & (
            tolerance_divisor * (max_low - min_high) <= max_low
        )

    has_match = F.exists(
        "days", lambda left: F.exists("other_days", lambda right: is_match(left, right))
    )
    return cells_df.join(shifted_df, ["block_id", "_period", "_band"]).filter(has_match)


def _find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `node, root, total` for each cell with an edge. Edges never cross blocks, so one shuffle is enough."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, other_node, size, other_size = (
                field.to_numpy() for field in batch["links"].flatten().flatten()
            )
            nodes, first_indices, edges = np.unique(
                np.concatenate([node, other_node]),
                return_index=True,
                return_inverse=True,
            )
            edges = edges.reshape(2, -1)
            root = np.arange(len(nodes))
            # Union-find: attach each root to the smallest adjacent root, then apply path compression.
            while (root[edges[0]] != root[edges[1]]).any():
                np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            component_sizes = np.zeros(len(nodes), dtype=np.int64)
            np.add.at(
                component_sizes, root, np.concatenate([size, other_size])[first_indices]
            )
            yield pa.record_batch(
                {"node": nodes, "root": nodes[root], "total": component_sizes[root]}
            )

    return (
        edges_df.groupBy("block_id")
        .agg(
            F.collect_list(F.struct("node", "other_node", "size", "other_size")).alias(
                "links"
            )
        )
        .select("links")
        .mapInArrow(label_components, "node bigint, root bigint, total bigint")
    )
