"""Forecast the daily number of new listings per city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zellige.operators.series import DailyCounts

_LEVEL_WEEKS = 4
_SEASONALITY_WEEKS = 16


def forecast_daily_counts(
    daily: DailyCounts, test_days: int = 28, horizon_days: int = 28
) -> DataFrame:
    """Return `key, day, actual, forecast` for the last `test_days` (held out) and the following `horizon_days`.

    The forecast is the key's recent level times a weekday seasonality factor. The factor is pooled across keys,
    since most have too few rows to estimate their own. Both are medians over weeks, which makes them robust to
    single-day bulk imports.
    """
    first_test_day = F.date_sub(daily.last_day, test_days - 1)
    series = daily.between(
        F.date_sub(first_test_day, 7 * _SEASONALITY_WEEKS),
        F.date_add(daily.last_day, horizon_days),
    ).withColumn("weekday", F.weekday("day"))
    history = series.filter(
        F.col("day").between(daily.first_day, F.date_sub(first_test_day, 1))
    ).withColumn("weeks_ago", F.ceil(F.datediff(first_test_day, "day") / 7))

    levels = (
        history.filter(F.col("weeks_ago") <= _LEVEL_WEEKS)
        .groupBy(daily.key, "weeks_ago")
        .agg(F.avg("row_count").alias("per_day"))
        .groupBy(daily.key)
        .agg(F.median("per_day").alias("level"))
    )
    weekday_factors = (
        history.groupBy("weeks_ago", "weekday")
        .agg(F.sum("row_count").alias("total"))
        .withColumn(
            "ratio",
            F.try_divide("total", F.avg("total").over(Window.partitionBy("weeks_ago"))),
        )
        .groupBy("weekday")
        .agg(F.median("ratio").alias("factor"))
    )

    forecast_rows = series.filter(F.col("day") >= first_test_day).join(
        levels, daily.key, "left"
    )
    return forecast_rows.join(F.broadcast(weekday_factors), "weekday", "left").select(
        daily.key,
        "day",
        F.when(F.col("day") <= daily.last_day, F.col("row_count")).alias("actual"),
        (F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias(
            "forecast"
        ),
    )
