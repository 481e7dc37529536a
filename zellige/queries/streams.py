"""Streaming jobs that process all available change feed data, then stop. Reuse `output_dir` to resume a job."""

from pyspark.sql import DataFrame, SparkSession

from zellige.plans.schema import FEED
from zellige.queries import inputs
from zellige.sources.tables import TableFolder
from zellige.streaming import summaries
from zellige.streaming.batches import stream_table
from zellige.streaming.screening import ScreeningStream


def stream_dedup_keep_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first message and the message count for each listing."""
    return _run_summary_stream(summaries.FIRST_MESSAGES, spark, data_dir, output_dir)


def stream_city_daily_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the listing version count, mean price and mean area per day, city and transaction type."""
    return _run_summary_stream(summaries.CITY_DAILY_KPIS, spark, data_dir, output_dir)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the feed's missing values, invalid dates, invalid prices and late messages per arrival date."""
    return _run_summary_stream(summaries.DAILY_QUALITY, spark, data_dir, output_dir)


def stream_impute_and_flag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute nulls and flag outliers in incoming listings, using statistics computed once from the full export."""
    screening = ScreeningStream(inputs.output(spark, output_dir))
    screening.take_statistics(inputs.read_export(spark, data_dir))
    screening.start(stream_table(TableFolder(spark, data_dir), FEED)).awaitTermination()
    return screening.screened.read().select("maj_id", "quartier", "nb_chambres", "keep")


def _run_summary_stream(
    summary: summaries.StreamingSummary,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    output = inputs.output(spark, output_dir)
    summary.start(
        stream_table(TableFolder(spark, data_dir), FEED), output
    ).awaitTermination()
    return summary.read(output)
