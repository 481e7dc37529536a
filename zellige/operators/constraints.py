"""Queries that find violations of database-style constraints, which file storage does not enforce."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.errors import DataQualityError
from zellige.functions.logic import concat_matching_labels, any_of
from zellige.operators.dimensions import attach_attributes
from zellige.operators.impute import drop_incomplete

_MAX_ERROR_EXAMPLES = 5


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def assert_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `DataQualityError` with a few example rows if `violations` is not empty."""
    examples = (
        violations.orderBy(violations.columns).limit(_MAX_ERROR_EXAMPLES).collect()
    )
    if examples:
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def split_incomplete(
    df: DataFrame, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with no nulls in `required` and the remaining rows, annotated with `null_columns`."""
    null_columns = concat_matching_labels(
        {column: F.isnull(column) for column in required}
    )
    has_null = " OR ".join(f"`{column}` IS NULL" for column in required)
    return drop_incomplete(df, required), df.filter(has_null).withColumn(
        "null_columns", null_columns
    )


def find_primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name, key_value, row_count` for each null or duplicate primary key (a table's first column)."""
    return (
        _union_primary_keys(tables, "string", "key_value")
        .groupBy("table_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .filter("key_value IS NULL OR row_count > 1")
    )


def find_foreign_key_violations(
    facts: DataFrame, fact_key: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return `fact_key, column_name, missing_id` for each unmatched non-null foreign key. Dimension ids must be unique."""
    lookups = {
        key: dim_df.select(key, F.lit(True).alias(f"_has_{key}"))
        for key, dim_df in dimensions.items()
    }
    missing_ids = [
        F.when(F.isnull(f"_has_{key}"), F.col(key)).alias(key) for key in dimensions
    ]
    return (
        attach_attributes(facts, lookups)
        .select(fact_key, *missing_ids)
        .unpivot(fact_key, list(dimensions), "column_name", "missing_id")
        .filter("missing_id IS NOT NULL")
    )


def find_orphan_candidates(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the facts that may have an orphaned foreign key. Each dimension's first column must hold unique ids.

    When ids are contiguous, a range check is sufficient. That predicate is pushed down to the scan, so files
    containing only valid facts are skipped. If any dimension has gaps in its ids, all facts are returned.
    """
    ids = _union_primary_keys(dimensions, "bigint", "id")
    id_stats = (
        ids.groupBy("table_name").agg(F.min("id"), F.max("id"), F.count("id")).collect()
    )
    contiguous_ranges = {
        key: (low, high)
        for key, low, high, count in id_stats
        if count and count == high - low + 1
    }
    if len(contiguous_ranges) < len(dimensions):
        return facts
    out_of_range_df = facts.filter(
        any_of(~F.col(key).between(*contiguous_ranges[key]) for key in dimensions)
    )
    # limit(0) lets Spark eliminate downstream joins on the empty relation, which avoids shuffling the dimensions.
    return out_of_range_df if out_of_range_df.count() else facts.limit(0)


def find_unused_dimension_ids(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return `table_name, member_id` for each dimension id (first column) absent from the same-named fact column."""
    foreign_keys = [
        F.col(dim_df.columns[0]).alias(name) for name, dim_df in dimensions.items()
    ]
    used_ids = facts.unpivot([], foreign_keys, "table_name", "member_id").distinct()
    return (
        _union_primary_keys(dimensions, "bigint", "member_id")
        .distinct()
        .join(used_ids, used_ids.columns, "left_anti")
    )


def find_rule_violations(
    df: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return `row_key, column_name` for each row and column whose violation condition in `rules` is true."""
    failed_columns = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    violations = df.select(
        F.col(key).cast("string").alias("row_key"),
        F.explode(failed_columns).alias("column_name"),
    )
    return violations.filter("column_name IS NOT NULL")


def _union_primary_keys(
    tables: Mapping[str, DataFrame], data_type: str, alias: str
) -> DataFrame:
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.col(df.columns[0]).cast(data_type).alias(alias),
        )
        for name, df in tables.items()
    )
