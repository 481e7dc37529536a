"""Operators to find, flag and remove duplicate rows. Keys are compared using null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zellige.functions.logic import concat_matching_labels
from zellige.operators.joins import lookup_join, materialize_with_stats
from zellige.operators.ordering import Order


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the first row per key, ordered by `order_by`.

    Spark plans this as a window group limit that also runs before the shuffle, so each task emits one row
    per key and hot keys cause no skew. Partitioning by the hash first avoids most string comparisons in the sort.
    """
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def flag_duplicates(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Add `first_<order_by>`, the minimum `order_by` value per key, and `is_duplicate`, which flags later rows."""
    first_col = f"first_{order_by}"
    return (
        lookup_join(
            df, _find_duplicate_keys(df, keys, order_by), keys, nulls_match=True
        )
        .withColumn(first_col, F.coalesce(first_col, order_by))
        .withColumn("is_duplicate", F.col(order_by) > F.col(first_col))
    )


def deduplicate_with_counts(
    df: DataFrame, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate on `columns`, keeping each group's minimum `order_by` value and its row count as `copies`."""
    deduplicated_df = df.groupBy(*columns).agg(
        F.min(order_by).alias(order_by), F.count("*").alias("copies")
    )
    return deduplicated_df.select(order_by, *columns, "copies")


def find_conflicts(
    df: DataFrame, key: str, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the row count, number of distinct `versions` and differing columns for each duplicate non-null key."""
    non_null_df = df.filter(F.col(key).isNotNull())
    duplicates_df = lookup_join(
        non_null_df,
        _find_duplicate_keys(non_null_df, [key], order_by).select(key),
        [key],
        how="inner",
    )

    def has_conflict(column: str) -> Column:
        non_null_count = F.count(column)
        return (F.min(column) != F.max(column)) | (
            (non_null_count > 0) & (non_null_count < F.count("*"))
        )

    return (
        deduplicate_with_counts(duplicates_df, [key, *columns], order_by)
        .groupBy(key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.min(order_by).alias(f"first_{order_by}"),
            F.count("*").alias("versions"),
            concat_matching_labels(
                {column: has_conflict(column) for column in columns}
            ).alias("differing_columns"),
        )
    )


def _find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    key_counts = df.groupBy(*keys).agg(
        F.min(order_by).alias(f"first_{order_by}"), F.count("*").alias("_rows")
    )
    return materialize_with_stats(key_counts.filter("_rows > 1").drop("_rows"))
