"""Exact summary statistics for profiling raw data before cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zellige.functions.logic import concat_matching_labels
from zellige.functions.numbers import parse_integer, parse_number
from zellige.operators.columns import COLUMN_NAME, aggregate_to_rows, quoted
from zellige.operators.ordering import get_top_n, add_row_numbers
from zellige.operators.quantiles import QUARTILES, compute_column_quantiles
from zellige.sources.scratch import materialize


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and null and non-null counts, along with the table's shape."""
    dtypes = df.dtypes
    metrics = {
        column: {
            "position": F.lit(position).cast("bigint"),
            "data_type": F.lit(data_type),
            "non_null": F.count(column),
            "row_count": F.count("*"),
        }
        for position, (column, data_type) in enumerate(dtypes, start=1)
    }
    return aggregate_to_rows(df, COLUMN_NAME, metrics).select(
        COLUMN_NAME,
        "position",
        "data_type",
        "non_null",
        (F.col("row_count") - F.col("non_null")).alias("null_count"),
        "row_count",
        F.lit(len(dtypes)).cast("bigint").alias("column_count"),
    )


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, minimum, maximum and exact quartiles."""
    quartiles = compute_column_quantiles(df, columns, QUARTILES)
    metrics = {
        column: {
            "value_count": F.count(column),
            "mean": F.avg(column),
            "std": F.stddev_samp(column),
            "minimum": F.min(column).cast("double"),
            **{
                name: F.lit(value).cast("double")
                for name, value in quartiles[column].values.items()
            },
            "maximum": F.max(column).cast("double"),
        }
        for column in columns
    }
    return aggregate_to_rows(df, COLUMN_NAME, metrics)


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values of each string column.

    A column with nulls is never inferred as bigint. The counts show how many values prevent a narrower type.
    """
    metrics = {
        column: {
            "rows": F.count("*"),
            "filled": F.count(quoted(column)),
            "numbers": F.count(parse_number(F.col(quoted(column)))),
            "integers": F.count(parse_integer(F.col(quoted(column)))),
        }
        for column in columns
    }
    return aggregate_to_rows(df, COLUMN_NAME, metrics).selectExpr(
        COLUMN_NAME,
        """CASE WHEN filled > numbers THEN 'string'
                WHEN rows > 0 AND integers = rows THEN 'bigint'
                ELSE 'double' END AS inferred_type""",
        "rows - filled AS null_count",
        "numbers",
        "integers",
        "filled - numbers AS other_texts",
    )


def apply_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the given string columns to the types inferred by `infer_types`."""
    if not columns:
        return df
    parsers = {"bigint": parse_integer, "double": parse_number}
    inferred_types = (
        infer_types(df, columns).select(COLUMN_NAME, "inferred_type").collect()
    )
    return df.withColumns(
        {
            name: parsers[dtype](F.col(quoted(name)))
            for name, dtype in inferred_types
            if dtype in parsers
        }
    )


def count_combinations(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Return one DataFrame per grouping set with the `count` of each value combination, using a single scan."""
    columns = list(
        dict.fromkeys(
            column for grouping_set in grouping_sets for column in grouping_set
        )
    )
    grouping_label = concat_matching_labels(
        {column: F.grouping(column) == 0 for column in columns}
    ).alias("_by")
    counts_df = materialize(
        df.groupingSets(grouping_sets, *columns).agg(
            grouping_label, F.count("*").alias("count")
        )
    )
    return [
        counts_df.filter(
            F.col("_by") == ",".join(sorted(grouping_set, key=columns.index))
        ).select(*grouping_set, "count")
        for grouping_set in grouping_sets
    ]


def distinct_in_order(df: DataFrame, column: str, order_col: str) -> DataFrame:
    """Return `position, <column>, first_<order_col>`, numbering distinct values (including null) by first occurrence."""
    first_seen_col = f"first_{order_col}"
    distinct_df = df.groupBy(column).agg(F.min(order_col).alias(first_seen_col))
    return add_row_numbers(distinct_df, [first_seen_col], "position").select(
        "position", column, first_seen_col
    )


def compute_value_counts(
    df: DataFrame, column: str, top_n: int | None = None
) -> DataFrame:
    """Return `position, <column>, frequency` for all non-null values, or only the `top_n` most frequent.

    Values are ranked by descending frequency, with ties broken by ascending value.
    """
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("frequency"))
    )
    order_by = [F.desc("frequency"), column]
    ranked_df = (
        add_row_numbers(counts_df, order_by, "position")
        if top_n is None
        else get_top_n(counts_df, order_by, top_n)
    )
    return ranked_df.select("position", column, "frequency")
