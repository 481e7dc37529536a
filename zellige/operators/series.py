"""Gap-filled daily time series. Series length depends on the date range, not on the input row count."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from zellige.sources.scratch import materialize


@dataclass(frozen=True)
class DailyCounts:
    """Sparse daily counts (`<key>, day, row_count`), with the first and last day across all keys."""

    key: str
    counts: DataFrame
    first_day: Column
    last_day: Column

    def between(self, start_date: Column, end_date: Column) -> DataFrame:
        """Return one row per key and day from `start_date` to `end_date` inclusive, filling missing counts with 0."""
        date_spine_df = (
            self.counts.select(self.key)
            .distinct()
            .withColumn("day", F.explode(F.sequence(start_date, end_date)))
        )
        return date_spine_df.join(self.counts, [self.key, "day"], "left").fillna(
            {"row_count": 0}
        )


def count_by_day(df: DataFrame, key_col: str, day: Column) -> DailyCounts:
    """Count rows per key and day, dropping rows where either is null."""
    observation = Observation()
    counts_df = materialize(
        df.select(key_col, day.alias("day"))
        .dropna()
        .groupBy(key_col, "day")
        .agg(F.count("*").alias("row_count"))
        .observe(
            observation,
            F.min(F.unix_date("day")).alias("first"),
            F.max(F.unix_date("day")).alias("last"),
        )
    )
    first_day, last_day = (
        F.date_from_unix_date(F.lit(observation.get[metric]).cast("int"))
        for metric in ("first", "last")
    )
    return DailyCounts(key_col, counts_df, first_day, last_day)
