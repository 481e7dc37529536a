"""Null imputation using group and global statistics.

Computing a statistic and applying it are separate steps, so statistics can be computed concurrently,
persisted, or applied to other data. They can also be computed from pre-aggregated rows, with `weight` naming
the row count column. Rows with a null group key belong to no group and are never imputed from group statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.errors import DataQualityError
from zellige.functions.dates import parse_iso_date
from zellige.operators.columns import COLUMN_NAME
from zellige.operators.duplicates import deduplicate
from zellige.operators.joins import lookup_join
from zellige.operators.quantiles import (
    compute_column_quantiles,
    compute_group_quantiles,
)

_MEDIAN = {"median": 0.5}


def compute_group_modes(
    rows: DataFrame, key: str, column: str, weight: str | None = None
) -> DataFrame:
    """Return `key, column` with each group's most frequent non-null value. Ties go to the smallest value."""
    counts = (
        drop_incomplete(rows, [key, column])
        .groupBy(key, column)
        .agg(F.sum(weight or F.lit(1)).alias("_rows"))
    )
    return deduplicate(counts, [key], [F.desc("_rows"), column]).drop("_rows")


def compute_group_medians(
    rows: DataFrame, key: str, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return `key, *columns` with each group's exact, unrounded medians."""
    medians = compute_group_quantiles(
        rows.filter(F.col(key).isNotNull()), [key], columns, _MEDIAN, weight
    )
    return medians.groupBy(key).agg(
        *(
            F.max(F.when(F.col(COLUMN_NAME) == column, F.col("median"))).alias(column)
            for column in columns
        )
    )


def compute_global_median(
    rows: DataFrame, column: str, weight: str | None = None
) -> float | None:
    """Return the exact median of a column, or None if it has no non-null values."""
    return compute_column_quantiles(rows, [column], _MEDIAN, weight)[column].values[
        "median"
    ]


def get_latest_date(rows: DataFrame, column: str) -> str | None:
    """Return the latest date in a column of yyyy-MM-dd strings. Raises `DataQualityError` on an invalid date."""
    date_str = F.col(column)
    invalid_date = F.when(parse_iso_date(date_str).isNull(), date_str)
    latest, invalid_example = (
        rows.select(column).distinct().agg(F.max(date_str), F.min(invalid_date)).first()
    )
    if invalid_example is not None:
        raise DataQualityError(
            f"{column} holds {invalid_example!r}, which is not a valid yyyy-MM-dd date"
        )
    return latest


def fill_nulls(
    rows: DataFrame, column: str, value: Column | str | float | None
) -> DataFrame:
    """Fill nulls in `column` with a constant or an expression."""
    return rows.withColumn(column, F.coalesce(column, F.lit(value)))


def fill_from_groups(rows: DataFrame, key: str, statistics: DataFrame) -> DataFrame:
    """Fill nulls from the matching columns of `statistics`, joined on `key`."""
    fill_cols = {
        column: f"_fill_{column}" for column in statistics.columns if column != key
    }
    joined_df = lookup_join(rows, statistics.withColumnsRenamed(fill_cols), [key])
    fill_exprs = {
        column: F.coalesce(column, fill_col) for column, fill_col in fill_cols.items()
    }
    return joined_df.withColumns(fill_exprs).drop(*fill_cols.values())


def drop_incomplete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`, as an alternative to imputation."""
    return rows.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


@dataclass(frozen=True)
class MedianCascade:
    """Imputes nulls with the group median, falling back to the global median computed after group imputation."""

    key: str
    column: str
    per_group: DataFrame
    overall: float | None

    @classmethod
    def fit(
        cls, rows: DataFrame, key: str, column: str, weight: str | None = None
    ) -> "MedianCascade":
        return cls.after(
            compute_group_medians(rows, key, [column], weight), rows, weight
        )

    @classmethod
    def after(
        cls, group_medians: DataFrame, rows: DataFrame, weight: str | None = None
    ) -> "MedianCascade":
        """Build the cascade for `rows` from precomputed `group_medians`, with columns `key, column`."""
        key, column = group_medians.columns
        return cls(
            key,
            column,
            group_medians,
            compute_global_median(
                fill_from_groups(rows, key, group_medians), column, weight
            ),
        )

    def fill_from_group(self, rows: DataFrame) -> DataFrame:
        return fill_from_groups(rows, self.key, self.per_group)

    def fill_remaining(self, rows: DataFrame) -> DataFrame:
        return fill_nulls(rows, self.column, self.overall)

    def fill(self, rows: DataFrame) -> DataFrame:
        return self.fill_remaining(self.fill_from_group(rows))
