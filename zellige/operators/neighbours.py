"""One-dimensional k-nearest-neighbour search within groups of any size.

Distinct values are indexed in a global sort order across all groups using range partitioning, so a value's
neighbours have nearby indices. A window function collects them within blocks of consecutive indices, which
distributes large groups across many tasks and avoids a pairwise join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zellige.operators.impute import drop_incomplete
from zellige.operators.ordering import add_row_numbers
from zellige.session import run_concurrently
from zellige.sources.scratch import materialize

# Block size as a multiple of the search radius. At this size, 1% of values are replicated to a second block.
_WINDOWS_PER_BLOCK = 200


def find_nearest_neighbours(
    probes_df: DataFrame,
    reference_df: DataFrame,
    group_cols: str | Sequence[str],
    value_col: str,
    tie_break: str,
    k: int,
) -> DataFrame:
    """Return `nearest`, an array of up to `k` reference rows from the same group, per distinct probe group and value.

    `group_cols` is one or more column names. Neighbours are ordered by distance on `value_col`, then by
    `tie_break`, which must be unique. Probes whose group is null or has no reference rows are dropped.
    """
    group_cols = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    keys = [*group_cols, value_col]
    points_df, probes_df = run_concurrently(
        reference_df.sparkSession,
        lambda: materialize(
            _group_into_points(reference_df, group_cols, value_col, tie_break, k)
        ),
        lambda: materialize(
            drop_incomplete(probes_df, group_cols).select(keys).distinct()
        ),
    )
    combined_df = points_df.select(*keys, F.lit(False).alias("_is_probe")).union(
        probes_df.select(*keys, F.lit(True))
    )
    points_df, probes_df, combined_df = run_concurrently(
        reference_df.sparkSession,
        lambda: add_row_numbers(points_df, keys, "_point"),
        lambda: add_row_numbers(probes_df, keys, "_probe"),
        lambda: add_row_numbers(combined_df, [*keys, "_is_probe"], "_place"),
    )

    points_before = F.col("_place") - F.col("_probe")
    indexed_probes_df = (
        combined_df.filter("_is_probe")
        .join(probes_df, keys)
        .select(*keys, points_before.alias("_point"))
    )
    candidates_df = _add_candidate_neighbours(
        indexed_probes_df, points_df.drop(value_col), group_cols, k
    )
    distances = F.transform(
        "_around",
        lambda row: F.struct(
            F.abs(row[value_col] - F.col(value_col)), row.alias("row")
        ),
    )
    return candidates_df.select(
        *keys, F.slice(F.sort_array(distances)["row"], 1, k).alias("nearest")
    )


def _group_into_points(
    df: DataFrame, group_cols: list[str], value_col: str, tie_break: str, k: int
) -> DataFrame:
    """Collect the first `k` rows per group and value into `_rows`. Both windows share one shuffle and one sort."""
    row_struct = F.struct(
        tie_break,
        *(column for column in df.columns if column not in (*group_cols, tie_break))
    )
    rank_window = Window.partitionBy(value_col, *group_cols).orderBy(tie_break)
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    top_k_df = df.withColumn("_rank", F.row_number().over(rank_window)).filter(
        F.col("_rank") <= k
    )
    collected_df = top_k_df.withColumn(
        "_rows", F.collect_list(row_struct).over(unbounded_window)
    )
    return collected_df.filter("_rank = 1").select(*group_cols, value_col, "_rows")


def _add_candidate_neighbours(
    probes_df: DataFrame, points_df: DataFrame, group_cols: list[str], radius: int
) -> DataFrame:
    """Add `_around`: same-group rows from `radius` points at or before the probe's `_point` and `radius` after it."""

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col("_point") + offset) / (radius * _WINDOWS_PER_BLOCK))

    # Replicate points near a boundary into the adjacent block, whose probes may also need them.
    replicated_df = points_df.withColumn(
        "_block", F.explode(F.sequence(get_block_id(-radius), get_block_id(radius - 1)))
    )
    neighbour_window = (
        Window.partitionBy("_block", *group_cols)
        .orderBy("_point")
        .rangeBetween(1 - radius, radius)
    )
    return (
        replicated_df.unionByName(
            probes_df.withColumn("_block", get_block_id(0)), allowMissingColumns=True
        )
        .withColumn("_around", F.collect_list("_rows").over(neighbour_window))
        .filter("_rows IS NULL AND size(_around) > 0")
        .select(*probes_df.columns, F.flatten("_around").alias("_around"))
    )
