"""Build validity periods (SCD Type 2) from timestamped observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zellige.operators.joins import hot_keys
from zellige.operators.ordering import RANGE_ID, range_partition_and_sort


def build_validity_periods(
    df: DataFrame, key_col: str, time_col: str, value_col: str, tie_break: str
) -> DataFrame:
    """Merge each key's consecutive observations with the same value into one validity period.

    Returns `<key_col>, version, <value_col>, valid_from, valid_to`; each key's last period is open-ended.
    Observations with the same key and timestamp are deduplicated by keeping the highest `tie_break`.
    Rows with a null key, time or value are dropped. Hot keys are range-partitioned by time and
    processed in parallel.
    """
    valid_df = df.dropna(subset=[key_col, time_col, value_col])
    output_cols = [
        key_col,
        F.col("version").cast("bigint"),
        value_col,
        "valid_from",
        "valid_to",
    ]

    def deduplicate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(key_col, F.col(time_col).alias("valid_from")).agg(
            F.max_by(value_col, tie_break).alias(value_col)
        )

    hot_key_buckets = hot_keys(valid_df, [key_col])
    if not hot_key_buckets:
        return _build_partition_periods(
            deduplicate(valid_df), [key_col], value_col
        ).select(output_cols)

    is_hot = F.xxhash64(key_col).isin(list(hot_key_buckets))
    num_partitions = sum(hot_key_buckets.values())
    partitioned_df = range_partition_and_sort(
        deduplicate(valid_df.filter(is_hot)), [key_col, "valid_from"], num_partitions
    )
    partitioned_df = partitioned_df.repartitionById(num_partitions, RANGE_ID)
    hot_periods_df = _merge_periods_across_ranges(
        _build_partition_periods(partitioned_df, [key_col, RANGE_ID], value_col),
        key_col,
        value_col,
    )
    other_periods_df = _build_partition_periods(
        deduplicate(valid_df.filter(~is_hot)), [key_col], value_col
    )
    return other_periods_df.select(output_cols).unionByName(
        hot_periods_df.select(output_cols)
    )


def _build_partition_periods(
    observations_df: DataFrame, partition_cols: list[str], value_col: str
) -> DataFrame:
    time_window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    return (
        observations_df.withColumn(
            "_unchanged",
            F.lag(value_col).over(time_window).eqNullSafe(F.col(value_col)),
        )
        .filter(~F.col("_unchanged"))
        .withColumns(
            {
                "version": F.row_number().over(time_window),
                "valid_to": F.lead("valid_from").over(time_window),
            }
        )
    )


def _merge_periods_across_ranges(
    periods_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Merge periods across range partition boundaries, using one summary row per hot key and partition."""
    range_window = Window.partitionBy(key_col).orderBy(RANGE_ID)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy(key_col)
        .orderBy(F.desc(RANGE_ID))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("_continues")
    first_change = F.when(is_continuation, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    periods_before = F.coalesce(
        F.sum(F.col("periods") - is_continuation.cast("int")).over(preceding_window),
        F.lit(0),
    )

    boundaries_df = (
        periods_df.groupBy(key_col, RANGE_ID)
        .agg(
            F.count("*").alias("periods"),
            F.min_by(value_col, "version").alias("first_value"),
            F.max_by(value_col, "version").alias("last_value"),
            F.min("valid_from").alias("first_start"),
            F.min("valid_to").alias("second_start"),
        )
        .withColumn(
            "_continues",
            F.lag("last_value").over(range_window).eqNullSafe(F.col("first_value")),
        )
        .select(
            key_col,
            RANGE_ID,
            is_continuation,
            (periods_before - is_continuation.cast("int")).alias("_shift"),
            F.last(first_change, ignorenulls=True)
            .over(following_window)
            .alias("_next_change"),
        )
    )
    return (
        periods_df.join(F.broadcast(boundaries_df), [key_col, RANGE_ID])
        .filter(~is_continuation | (F.col("version") > 1))
        .withColumns(
            {
                "version": F.col("version") + F.col("_shift"),
                "valid_to": F.coalesce("valid_to", "_next_change"),
            }
        )
    )
