"""Operators to build and extend dimensions and to look up surrogate keys and attributes.

Dimension members are compared on all attributes using null-safe equality.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from zellige.operators.joins import (
    ROW_COUNT,
    KeyCounts,
    fits_broadcast,
    lookup_join,
    materialize_with_stats,
    split_by_bloom_filter,
)
from zellige.operators.ordering import add_row_numbers
from zellige.sources.scratch import materialize
from zellige.sources.tables import Table


@dataclass(frozen=True)
class DimensionExtension:
    """New dimension members (`added`), their `count`, and a surrogate key `index` of all incoming members."""

    added: DataFrame
    count: int
    index: DataFrame


def build_dimension(
    df: DataFrame, dimension: Table, order_by: Column | str, counted: bool = False
) -> DataFrame:
    """Return the distinct members of `df` with consecutive surrogate keys from 1, by first appearance in `order_by`.

    If `counted` is true, include each member's row count as ROW_COUNT.
    """
    return _assign_surrogate_keys(
        _members(df, dimension, order_by, counted),
        _dimension_schema(dimension, counted),
        1,
    )


def build_dimensions(
    df: DataFrame, dimensions: Sequence[Table], order_by: Column, counted: bool = False
) -> dict[Table, DataFrame]:
    """Build several dimensions with disjoint attributes in one scan and one sort. See `build_dimension`."""
    grouping_sets = [dimension.attributes for dimension in dimensions]
    dimension_index = F.coalesce(
        *(
            F.when(F.grouping(columns[0]) == 0, i)
            for i, columns in enumerate(grouping_sets)
        )
    )
    members = (
        df.withColumn("_seen", order_by)
        .groupingSets(grouping_sets, *chain(*grouping_sets))
        .agg(dimension_index.alias("_dimension"), *_member_aggregates("_seen", counted))
    )
    numbered_df = add_row_numbers(members, ["_first_seen"], "_id", part="_dimension")
    return {
        dimension: _dimension_schema(dimension, counted).conform(
            numbered_df.filter(f"_dimension = {i}").withColumnRenamed(
                "_id", dimension.key
            )
        )
        for i, dimension in enumerate(dimensions)
    }


def plan_dimension_extension(
    df: DataFrame,
    dimension: Table,
    order_by: Column | str,
    existing_df: DataFrame,
    get_max_id: Callable[[], int],
) -> DimensionExtension:
    """Map each member of `df` to its lowest existing id, or assign ids after `get_max_id()` by first appearance.

    A small batch is broadcast to find its members in one scan, without shuffling the dimension.
    For a large batch, a Bloom filter limits the shuffle to existing members that may match.
    """
    key = dimension.key
    attributes = dimension.attributes
    incoming_df = materialize_with_stats(_members(df, dimension, order_by))
    if fits_broadcast(incoming_df):
        existing_df = lookup_join(
            existing_df,
            incoming_df.select(attributes),
            attributes,
            how="inner",
            nulls_match=True,
        )
    else:
        existing_df, _ = split_by_bloom_filter(existing_df, incoming_df, attributes)
    new_member_metrics = Observation()
    resolved_df = materialize(
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(attributes)
        .agg(F.min(key).alias(key), F.min("_first_seen").alias("_first_seen"))
        .filter("_first_seen IS NOT NULL")
        .observe(new_member_metrics, F.count_if(F.isnull(key)).alias("members"))
    )
    matched_df = dimension.conform(resolved_df.filter(F.col(key).isNotNull()))
    if not new_member_metrics.get["members"]:
        return DimensionExtension(matched_df.filter(F.lit(False)), 0, matched_df)
    added_df = _assign_surrogate_keys(
        resolved_df.filter(F.isnull(key)), dimension, get_max_id() + 1
    )
    return DimensionExtension(
        added_df, new_member_metrics.get["members"], matched_df.union(added_df)
    )


def greatest_id(dimension: Table, *holders: DataFrame) -> int:
    """Return the maximum value of the dimension's key across the given DataFrames, or 0 if there is none."""
    ids = holders[0].select(dimension.key)
    for df in holders[1:]:
        ids = ids.union(df.select(dimension.key))
    return ids.agg(F.max(dimension.key)).first()[0] or 0


def build_key_index(
    members: DataFrame,
    dimension: Table,
    attributes: Sequence[str] | None = None,
    counted: bool = False,
) -> DataFrame:
    """Return the lowest id for each combination of `attributes`, so that lookup joins do not fan out.

    If `counted` is true, include the sum of ROW_COUNT for each combination.
    """
    grouped = members.groupBy(*(attributes or dimension.attributes))
    counts = [F.sum(ROW_COUNT).alias(ROW_COUNT)] if counted else []
    return materialize_with_stats(
        grouped.agg(F.min(dimension.key).alias(dimension.key), *counts)
    )


def attach_keys(
    df: DataFrame,
    indexes: Mapping[str, DataFrame],
    counts: Mapping[str, KeyCounts] | None = None,
) -> DataFrame:
    """Add each surrogate key in `indexes` by joining on the index's other columns. Unmatched rows get null.

    Providing `counts` for a key skips the scan for skewed values.
    """
    keyed_df, counts = df, counts or {}
    for key, index in indexes.items():
        attributes = [column for column in index.columns if column != key]
        keyed_df = lookup_join(
            keyed_df, index, attributes, nulls_match=True, keys_from=counts.get(key, df)
        )
    return keyed_df


def attach_attributes(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    keys_from: DataFrame | None = None,
    counts: Mapping[str, KeyCounts] | None = None,
) -> DataFrame:
    """Join each dimension's attributes onto `facts`. Attributes are null for null or unmatched foreign keys.

    The first column of `facts` must be its primary key. Dimensions too large to broadcast are joined first, so
    the facts are shuffled while they have few columns. If `facts` comes from a join, pass that join's input as
    `keys_from`. Providing `counts` for a key skips scanning either DataFrame for skewed values.
    """
    joined_df = facts
    keys_from = facts if keys_from is None else keys_from
    counts = counts or {}
    for key in sorted(dimensions, key=lambda key: fits_broadcast(dimensions[key])):
        joined_df = lookup_join(
            joined_df,
            dimensions[key],
            [key],
            keys_from=counts.get(key, keys_from),
            spread_by=facts.columns[:1],
        )
    attributes = [
        column
        for key, dim_df in dimensions.items()
        for column in dim_df.columns
        if column != key
    ]
    return joined_df.select(
        *(f"`{column}`" for column in (*facts.columns, *attributes))
    )


def _members(
    df: DataFrame, dimension: Table, order_by: Column | str, counted: bool = False
) -> DataFrame:
    return df.groupBy(dimension.attributes).agg(*_member_aggregates(order_by, counted))


def _member_aggregates(order_by: Column | str, counted: bool) -> list[Column]:
    first_seen = F.min(order_by).alias("_first_seen")
    return [first_seen, F.count("*").alias(ROW_COUNT)] if counted else [first_seen]


def _dimension_schema(dimension: Table, counted: bool) -> Table:
    return (
        replace(dimension, types={**dimension.types, ROW_COUNT: "bigint"})
        if counted
        else dimension
    )


def _assign_surrogate_keys(
    members: DataFrame, dimension: Table, first_id: int
) -> DataFrame:
    return dimension.conform(
        add_row_numbers(members, ["_first_seen"], dimension.key, first_id)
    )
