"""Exact quantiles by histogram refinement, without sorting rows or collecting a group's values in one task.

Spark's built-in `percentile` keeps every distinct value of a group in one task's memory. This module
instead builds a fine-grained histogram in one scan and uses cumulative counts to find the bucket that
contains each target rank. Usually that bucket has a single distinct value, which ends the search.
Otherwise another scan subdivides only that bucket. Only per-bucket counts are shuffled, and the
number of buckets depends on the range of the values, not on the row count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from zellige.operators.columns import COLUMN_NAME, create_literal_df
from zellige.operators.joins import lookup_join
from zellige.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Buckets per factor of e in the first scan, enough to distinguish year values half a year apart.
_LOG_BUCKET_SCALE = 5_000
# Sub-buckets per interval in each refinement scan. Three refinements exhaust the precision of a double.
_REFINEMENT_BUCKETS = 65_536


@dataclass(frozen=True)
class ColumnQuantiles:
    """A column's non-missing value count and its quantiles by name. Quantiles are None if the count is 0."""

    count: int
    values: dict[str, float | None]


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> dict[str, ColumnQuantiles]:
    """Compute exact quantiles for each column, ignoring nulls.

    Quantile p of n values is linearly interpolated at the zero-based position p * (n - 1). `weight`
    optionally names a column of frequency weights.
    """
    values_df = _unpivot_values(df, columns, [], weight)
    targets_df = _find_initial_targets(values_df, ["_column"], probabilities)
    counts = dict.fromkeys(columns, 0)
    values_by_rank = {}
    while True:
        targets = targets_df.collect()
        for target in targets:
            column = columns[target["_column"]]
            counts[column] = target["value_count"]
            values_by_rank[column, target["_rank"]] = target["_found"]
        unresolved = [target for target in targets if target["_found"] is None]
        if not unresolved:
            break
        targets_df = _refine_targets(
            values_df,
            ["_column"],
            create_literal_df(df.sparkSession, unresolved, targets_df.schema),
        )

    def interpolate_quantile(column: str, probability: float) -> float | None:
        if not counts[column]:
            return None
        rank, fraction = divmod(probability * (counts[column] - 1), 1)
        lower = values_by_rank[column, int(rank)]
        return (
            lower + (values_by_rank[column, int(rank) + 1] - lower) * fraction
            if fraction
            else lower
        )

    return {
        column: ColumnQuantiles(
            counts[column],
            {
                name: interpolate_quantile(column, p)
                for name, p in probabilities.items()
            },
        )
        for column in columns
    }


def compute_group_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    weight: str | None = None,
    interpolate: bool = True,
) -> DataFrame:
    """Compute exact quantiles per group as `*group_cols, column_name, value_count` and one column per probability.

    Null keys form their own group. No row is returned for a column that has no values in a group.
    If `interpolate` is false, a quantile that falls between two values takes the lower one.
    """
    keys = [*group_cols, "_column"]
    values_df = _unpivot_values(df, columns, group_cols, weight)
    is_resolved = F.col("_found").isNotNull()

    targets_df, unresolved_count = _materialize_targets(
        _find_initial_targets(values_df, keys, probabilities)
    )
    resolved_df = targets_df.filter(is_resolved)
    while unresolved_count:
        targets_df, unresolved_count = _materialize_targets(
            _refine_targets(values_df, keys, targets_df.filter(~is_resolved))
        )
        resolved_df = resolved_df.unionByName(targets_df.filter(is_resolved))

    def build_quantile_expr(probability: float) -> Column:
        position = _quantile_position_sql(probability)
        lower, upper = (
            f"max(IF(_rank = {round_fn}({position}), _found, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(
            f"{lower} + ({upper} - {lower}) * ({position} % 1)"
            if interpolate
            else lower
        )

    grouped = resolved_df.groupBy(
        *group_cols,
        F.lit(list(columns))[F.col("_column")].alias(COLUMN_NAME),
        "value_count",
    )
    return grouped.agg(
        *(
            build_quantile_expr(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def _unpivot_values(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str], weight: str | None
) -> DataFrame:
    """Unpivot to one row per non-null, non-NaN value, with its column index and log-scale bucket."""
    values_sql = ", ".join(f"double(`{column}`)" for column in columns)
    return (
        df.select(
            *group_cols,
            (F.col(weight) if weight else F.lit(1)).alias("_weight"),
            F.expr(f"posexplode(array({values_sql})) AS (_column, _value)"),
        )
        .filter("_value IS NOT NULL AND NOT isnan(_value)")
        .withColumn(
            "_slice",
            F.expr(f"floor(signum(_value) * log1p(abs(_value)) * {_LOG_BUCKET_SCALE})"),
        )
    )


def _quantile_position_sql(probability: float) -> str:
    if not 0 <= probability <= 1:
        raise ValueError(f"probability {probability} is not between 0 and 1")
    return f"((value_count - 1) * {float(probability)!r}D)"


def _find_initial_targets(
    values_df: DataFrame, keys: list[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group and target rank, with the bucket that contains that rank."""
    positions = [
        _quantile_position_sql(probability) for probability in probabilities.values()
    ]
    contains_target_rank = " OR ".join(
        f"{position} > _before - 1 AND {position} < _before + _size"
        for position in positions
    )
    ranks_sql = ", ".join(
        f"floor({position}), ceil({position})" for position in positions
    )
    buckets_df = _aggregate_buckets(values_df, keys, "_slice").withColumnRenamed(
        "_total", "value_count"
    )
    candidates_df = buckets_df.filter(contains_target_rank).selectExpr(
        "*", f"explode(array_distinct(array({ranks_sql}))) AS _rank"
    )
    return _select_target_buckets(candidates_df, keys, "_rank")


def _refine_targets(
    values_df: DataFrame, keys: list[str], targets_df: DataFrame
) -> DataFrame:
    """Narrow each target's interval to the equal-width sub-bucket that contains its rank."""
    in_range_df = (
        lookup_join(
            values_df, targets_df, [*keys, "_slice"], how="inner", nulls_match=True
        )
        .filter("_value BETWEEN _low AND _high")
        .withColumn(
            "_part",
            F.expr(f"floor((_value - _low) / (_high - _low) * {_REFINEMENT_BUCKETS})"),
        )
    )
    sub_buckets_df = _aggregate_buckets(
        in_range_df, [*keys, "_slice", "value_count", "_rank", "_offset"], "_part"
    )
    return _select_target_buckets(sub_buckets_df, keys, "_offset")


def _aggregate_buckets(
    values_df: DataFrame, keys: list[str], bucket_col: str
) -> DataFrame:
    window_sql = (
        f"PARTITION BY {', '.join(f'`{key}`' for key in keys)} ORDER BY {bucket_col}"
    )
    return (
        values_df.groupBy(*keys, bucket_col)
        .agg(
            F.expr("sum(_weight) AS _size"),
            F.expr("min(_value) AS _low"),
            F.expr("max(_value) AS _high"),
        )
        .selectExpr(
            "*",
            f"sum(_size) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) - _size AS _before",
            f"sum(_size) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _total",
        )
    )


def _select_target_buckets(
    buckets_df: DataFrame, keys: list[str], rank_col: str
) -> DataFrame:
    """Keep the bucket containing each target rank. A target is resolved if it is the bucket's min, max or only value."""
    resolved_value = F.expr(
        "CASE WHEN _offset = 0 OR _low = _high THEN _low WHEN _offset = _size - 1 THEN _high END AS _found"
    )
    return (
        buckets_df.withColumn("_offset", F.expr(f"{rank_col} - _before"))
        .filter("_offset >= 0 AND _offset < _size")
        .select(
            *keys,
            "value_count",
            "_rank",
            "_slice",
            "_offset",
            "_low",
            "_high",
            resolved_value,
        )
    )


def _materialize_targets(targets_df: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = materialize(
        targets_df.observe(
            observation, F.count_if(F.isnull("_found")).alias("unsettled")
        )
    )
    return materialized_df, observation.get["unsettled"]
