"""Approximate aggregations with known error rates. Each needs one scan and fixed memory per group."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.operators.columns import COLUMN_NAME, aggregate_to_rows
from zellige.operators.outliers import IQR_FACTOR, fences_from_quartiles

# 2^15 registers give a standard error of about 0.6 percent.
_DISTINCT_SKETCH_BITS = 15
# A frequent-items sketch with m counters has a count error of at most 3.5 / m times the row count.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_fences(
    df: DataFrame, columns: Sequence[str], rank_error: float, factor: float = IQR_FACTOR
) -> DataFrame:
    """Estimate each column's quartiles, with relative rank error at most `rank_error`, and derive IQR fences."""
    aggregations = {
        column: {
            "value_count": F.count(column),
            "quartiles": _quantile_sketch(column, [0.25, 0.75], rank_error),
        }
        for column in columns
    }
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    lower, upper = fences_from_quartiles(q1, q3, factor)
    stats = {"q1": q1, "q3": q3, "lower_fence": lower, "upper_fence": upper}
    return (
        aggregate_to_rows(df, COLUMN_NAME, aggregations)
        .withColumns(stats)
        .drop("quartiles")
    )


def estimate_group_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return `*group_by, value_count` and one quantile per probability, with rank error at most `rank_error`."""
    sketch = _quantile_sketch(column, list(probabilities.values()), rank_error)
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("value_count"),
            *(sketch[i].alias(name) for i, name in enumerate(probabilities))
        )
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""

    def approx_distinct(column: str) -> Column:
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS))

    aggregations = {
        column: {
            "non_null": F.count(column),
            "distinct_estimate": approx_distinct(column),
        }
        for column in columns
    }
    return aggregate_to_rows(df, COLUMN_NAME, aggregations)


def estimate_frequent_numbers(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Return `column, frequency_estimate` for every number that makes up at least `min_share` of non-null values.

    Values with a share below `min_share - error` are never reported. The count error is at most `error`
    times the non-null count.
    """
    top_k = math.ceil(1 / (min_share - error))
    num_counters = max(math.ceil(2 * _FREQUENT_ITEMS_ERROR / error), top_k)
    # Adding zero normalises -0.0 to 0.0; the sketch would otherwise count them separately.
    sketch = F.call_function(
        "approx_top_k", F.col(column) + 0.0, F.lit(top_k), F.lit(num_counters)
    )
    return (
        df.filter(F.col(column).isNotNull())
        .agg(F.count("*").alias("values"), sketch.alias("heaviest"))
        .select("values", F.inline("heaviest"))
        .filter(F.col("count") >= F.col("values") * (min_share - error / 2))
        .select(F.col("item").alias(column), F.col("count").alias("frequency_estimate"))
    )


def _quantile_sketch(
    column: str, probabilities: list[float], rank_error: float
) -> Column:
    """Approximate quantiles at half the allowed error, leaving headroom for merging per-task sketches."""
    return F.percentile_approx(
        F.col(column).cast("double"), probabilities, math.ceil(2 / rank_error)
    )
