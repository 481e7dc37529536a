"""Distributed forward and backward fill of nulls across a whole table, in file order.

Rows are partitioned into blocks by position, and each block is filled independently. The block boundary
values form a much smaller table, which is filled recursively to get the value carried into each block.
Rows are shuffled once, and no window partition holds more than one block.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row-level blocks are small enough for a window partition to fit in memory. Upper-level blocks are larger,
# so that three upper levels cover the rest of a 64-bit position.
_ROW_BLOCK_BITS = 10
_UPPER_BLOCK_BITS = 18


class _FillDirection(NamedTuple):
    sort: Callable[[str], Column]
    last_by: Callable[[str, Column], Column]


_FORWARD = _FillDirection(F.asc, F.max_by)
_BACKWARD = _FillDirection(F.desc, F.min_by)


def fill_from_neighbours(
    df: DataFrame,
    column: str,
    position_col: str,
    *,
    forward: str | None = None,
    backward: str | None = None,
) -> DataFrame:
    """Add forward- and/or backward-filled copies of `column`, with no limit on consecutive nulls.

    `position_col` must be a unique integer column. `forward` names the output column filled from lower
    positions, and `backward` names the one filled from higher positions.
    """
    directions = {
        name: direction
        for name, direction in ((forward, _FORWARD), (backward, _BACKWARD))
        if name
    }
    min_pos, max_pos = df.agg(F.min(position_col), F.max(position_col)).first()
    source_cols = dict.fromkeys(directions, column)
    neighbours_df = _add_last_non_null(
        df,
        position_col,
        (max_pos or 0) - (min_pos or 0),
        _ROW_BLOCK_BITS,
        source_cols,
        directions,
    )
    return neighbours_df.withColumns(
        {name: F.coalesce(column, name) for name in directions}
    )


def _add_last_non_null(
    df: DataFrame,
    position_col: str,
    span: int,
    block_bits: int,
    source_cols: Mapping[str, str],
    directions: Mapping[str, _FillDirection],
) -> DataFrame:
    """Add a column per `source_cols` entry with its source's last non-null value strictly before the row in fill order."""

    def last_non_null_over(window: Window, name: str) -> Column:
        preceding_rows = window.orderBy(
            directions[name].sort(position_col)
        ).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(source_cols[name], ignorenulls=True).over(preceding_rows)

    if span >> block_bits == 0:
        return df.withColumns(
            {name: last_non_null_over(Window, name) for name in source_cols}
        )

    block_col = f"_block_of_{position_col}"
    blocked_df = df.withColumn(
        block_col, F.shiftright(F.col(position_col).cast("bigint"), block_bits)
    )
    carry_out_cols = {name: f"_leaving_{name}" for name in source_cols}
    carry_out_df = blocked_df.groupBy(block_col).agg(
        *(
            directions[name]
            .last_by(source, F.when(F.col(source).isNotNull(), F.col(position_col)))
            .alias(carry_out_cols[name])
            for name, source in source_cols.items()
        )
    )
    carry_in_df = _add_last_non_null(
        carry_out_df,
        block_col,
        span >> block_bits,
        _UPPER_BLOCK_BITS,
        carry_out_cols,
        directions,
    ).drop(*carry_out_cols.values())
    fill_exprs = {
        name: F.coalesce(last_non_null_over(Window.partitionBy(block_col), name), name)
        for name in source_cols
    }
    return (
        blocked_df.repartition(block_col)
        .join(carry_in_df, block_col)
        .withColumns(fill_exprs)
        .drop(block_col)
    )
