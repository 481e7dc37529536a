"""Global ordering operators that avoid moving all rows to a single partition.

The data is range-partitioned and sorted. Each partition numbers its rows locally, and the row counts
of the preceding partitions determine its global offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zellige.sources.scratch import materialize

RANGE_ID = "_range"
SLOT_ID = "_slot"

type Order = Sequence[Column | str]


def range_partition_and_sort(
    df: DataFrame, order_by: Order, num_partitions: int | None = None
) -> DataFrame:
    """Sort by `order_by`, which must have no ties, and add the RANGE_ID and SLOT_ID columns.

    Both increase in sort order, and slot IDs are consecutive within a partition. If `num_partitions` is
    omitted, it is chosen from the data size. The result is materialized because range boundaries
    change each time the sort is evaluated.
    """
    sorted_df = df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *order_by
    ).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {RANGE_ID: F.spark_partition_id(), SLOT_ID: F.monotonically_increasing_id()}
        )
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    start: int = 1,
    part: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, ordered by `order_by` and beginning at `start`.

    To share one sort across a few unioned tables, pass a `part` column holding the table index (0, 1, ...).
    Numbering restarts for each table.
    """
    sorted_df = range_partition_and_sort(df, [part, *order_by] if part else order_by)
    partition_stats_df = sorted_df.groupBy(
        RANGE_ID, F.col(part) if part else F.lit(0).alias("part")
    ).agg(F.min(SLOT_ID), F.count("*"))
    range_offsets, part_offsets, position = {}, {}, 0
    for range_id, part_id, first_slot, row_count in sorted(
        partition_stats_df.collect()
    ):
        range_offsets[range_id] = start + position - first_slot
        part_offsets.setdefault(part_id, position)
        position += row_count

    def build_offset_sql(offsets: dict[int, int], key: str) -> str:
        return f"array({', '.join(f'{offsets.get(index, 0)}L' for index in range(max(offsets, default=0) + 1))})[{key}]"

    row_number = F.expr(
        f"{SLOT_ID} + {build_offset_sql(range_offsets, RANGE_ID)} - {build_offset_sql(part_offsets, part or '0')}"
    )
    return sorted_df.withColumn(output_col, row_number).drop(RANGE_ID, SLOT_ID)


def get_top_n(
    df: DataFrame, order_by: Order, n: int, numbered_by: Order | None = None
) -> DataFrame:
    """Return the first `n` rows by `order_by`, with a 1-based `position` ordered by `numbered_by` or `order_by`.

    Each task keeps only its local top `n` rows, which avoids a full sort or shuffle.
    """
    position = F.row_number().over(Window.orderBy(*(numbered_by or order_by)))
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(position.cast("bigint").alias("position"), "*")
    )


def get_head_and_tail(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """Return the first and last `n` rows by the unique `order_col`, with their `side` and `position` within it.

    The sort keys are collected first, so only the few parts of the table that contain them are read in full.
    """
    side_dfs = []
    for side, sort_order in (("head", F.asc(order_col)), ("tail", F.desc(order_col))):
        key_values = [
            row[order_col] for row in df.select(order_col).orderBy(sort_order).take(n)
        ]
        numbered_df = get_top_n(
            df.filter(F.col(order_col).isin(key_values)), [order_col], n
        )
        side_dfs.append(numbered_df.select(F.lit(side).alias("side"), "*"))
    return DataFrame.union(*side_dfs)
