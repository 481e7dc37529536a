"""Outlier detection using Tukey's fences, set at a multiple of the IQR beyond the exact quartiles."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zellige.functions.logic import all_of
from zellige.operators.columns import create_literal_df
from zellige.operators.joins import lookup_join
from zellige.operators.quantiles import (
    compute_column_quantiles,
    compute_group_quantiles,
)
from zellige.sources.scratch import materialize, scratch_scope

IQR_FACTOR = 1.5

_OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}
_FENCES_SCHEMA = "column_name string, value_count bigint, q1 double, q3 double, iqr double, lower_fence double, upper_fence double"


@dataclass(frozen=True)
class Fences:
    """Quartiles and fences for one column. If it has no values, they are None and every value is rejected."""

    value_count: int
    q1: float | None = None
    q3: float | None = None
    iqr: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    def admit(self, column: str) -> Column:
        """Return a predicate that checks whether `column` is within the fences, inclusive. Nulls yield false."""
        return within_all_fences({column: self})


def fences_from_quartiles[Number: (float, Column)](
    q1: Number, q3: Number, iqr_factor: float
) -> tuple[Number, Number]:
    """Return the lower and upper fences for quartiles given as numbers or columns."""
    return q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1)


def compute_fences(
    df: DataFrame,
    columns: Sequence[str],
    iqr_factor: float = IQR_FACTOR,
    weight: str | None = None,
) -> dict[str, Fences]:
    """Compute the fences for each column, sharing the same scans of the unfiltered input."""
    fences = {}
    for column, quartiles in compute_column_quantiles(
        df, columns, _OUTER_QUARTILES, weight
    ).items():
        q1 = quartiles.values["q1"]
        q3 = quartiles.values["q3"]
        stats = (
            (q1, q3, q3 - q1, *fences_from_quartiles(q1, q3, iqr_factor))
            if quartiles.count
            else ()
        )
        fences[column] = Fences(quartiles.count, *stats)
    return fences


def fences_to_table(spark: SparkSession, fences: Mapping[str, Fences]) -> DataFrame:
    """Convert fences to a DataFrame with one row per column, for reporting or storage."""
    return create_literal_df(
        spark,
        [(column, *vars(f).values()) for column, f in fences.items()],
        _FENCES_SCHEMA,
    )


def fences_from_table(fences_df: DataFrame) -> dict[str, Fences]:
    """Load fences from a DataFrame created by `fences_to_table`."""
    return {column: Fences(*stats) for column, *stats in fences_df.collect()}


def within_all_fences(fences: Mapping[str, Fences]) -> Column:
    """Return a predicate that checks whether every column is within its fences."""
    if not all(column_fences.value_count for column_fences in fences.values()):
        return F.lit(False)
    return _within_bounds(_fences_to_bounds(fences))


def drop_outliers(
    df: DataFrame, columns: Sequence[str], iqr_factor: float = IQR_FACTOR
) -> DataFrame:
    """Keep the rows that are within the fences of all `columns`. The filter is pushed down to the scan."""
    return df.filter(within_all_fences(compute_fences(df, columns, iqr_factor)))


def flag_outliers(
    df: DataFrame, columns: Sequence[str], iqr_factor: float = IQR_FACTOR
) -> DataFrame:
    """Add a `<column>_ok` flag for each column, and a `keep` flag for rows that `drop_outliers` would keep."""
    fences = compute_fences(df, columns, iqr_factor)
    flags = {f"{column}_ok": fences[column].admit(column) for column in columns}
    return df.withColumns({**flags, "keep": all_of(flags.values())})


def flag_outliers_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    iqr_factor: float = IQR_FACTOR,
) -> DataFrame:
    """Add the per-group `lower_fence` and `upper_fence`, and a `<column>_ok` flag."""
    lower, upper = fences_from_quartiles(F.col("q1"), F.col("q3"), iqr_factor)
    quartiles_df = compute_group_quantiles(df, group_cols, [column], _OUTER_QUARTILES)
    fences_df = quartiles_df.select(
        *group_cols, lower.alias("lower_fence"), upper.alias("upper_fence")
    )
    is_inlier = F.expr(
        f"coalesce(`{column}` BETWEEN lower_fence AND upper_fence, false)"
    )
    return lookup_join(df, fences_df, group_cols, nulls_match=True).withColumn(
        f"{column}_ok", is_inlier
    )


def flag_outliers_iteratively(
    df: DataFrame,
    columns: Sequence[str],
    output_col: str,
    iqr_factor: float = IQR_FACTOR,
) -> DataFrame:
    """Add `output_col`, the iteration that would remove each row if `drop_outliers` were run to convergence.

    Iterations read only the distinct value combinations and their counts. The remaining rows are described
    by per-column bounds, so each iteration is a simple filter on that table and lineage does not grow.
    The loop stops once the fences are unchanged, since another iteration would remove nothing.
    """
    iteration_exprs: list[Column] = []
    with scratch_scope(df.sparkSession):
        counts_df = materialize(df.groupBy(*columns).agg(F.count("*").alias("_rows")))
        cumulative_bounds = dict.fromkeys(columns, (float("-inf"), float("inf")))
        previous_bounds, fences = None, compute_fences(
            counts_df, columns, iqr_factor, "_rows"
        )
        while (bounds := _fences_to_bounds(fences)) != previous_bounds:
            iteration_exprs.append(
                F.when(~within_all_fences(fences), len(iteration_exprs) + 1)
            )
            if not all(column_fences.value_count for column_fences in fences.values()):
                break
            cumulative_bounds = {
                c: (
                    max(cumulative_bounds[c][0], lower),
                    min(cumulative_bounds[c][1], upper),
                )
                for c, (lower, upper) in bounds.items()
            }
            previous_bounds, fences = bounds, compute_fences(
                counts_df.filter(_within_bounds(cumulative_bounds)),
                columns,
                iqr_factor,
                "_rows",
            )
    return df.withColumn(output_col, F.coalesce(*iteration_exprs).cast("bigint"))


def _fences_to_bounds(fences: Mapping[str, Fences]) -> dict[str, tuple[float, float]]:
    return {
        column: (column_fences.lower_fence, column_fences.upper_fence)
        for column, column_fences in fences.items()
    }


def _within_bounds(bounds: Mapping[str, tuple[float, float]]) -> Column:
    conditions = [
        f"`{column}` IS NOT NULL AND `{column}` >= double('{lower!r}') AND `{column}` <= double('{upper!r}')"
        for column, (lower, upper) in bounds.items()
    ]
    return F.expr(" AND ".join(conditions))
