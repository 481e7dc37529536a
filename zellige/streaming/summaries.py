"""Streaming aggregations over the change feed.

Each aggregation returns the same rows for batch and streaming input. Rows are partially aggregated
before the shuffle, so a listing that accounts for most of the messages does not cause task skew.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zellige.functions.dates import parse_iso_date
from zellige.operators.columns import create_literal_df
from zellige.plans.rules import has_invalid_price, standardize_labels
from zellige.plans.schema import FEED
from zellige.sources.tables import TableFolder
from zellige.streaming.batches import BatchPartitionedTable, start_foreach_batch

VERSION_COLUMNS = [
    "annonce_id",
    "modifie_le",
    "ville",
    "transaction",
    "prix",
    "surface",
]


def first_messages(feed: DataFrame) -> DataFrame:
    """Return the first message received and the total message count for each listing."""
    first_message = F.min(F.struct("recu_le", "maj_id", "ville", "prix"))
    return (
        feed.groupBy("annonce_id")
        .agg(first_message.alias("first"), F.count("*").alias("messages"))
        .select(
            "annonce_id",
            "first.maj_id",
            "first.recu_le",
            "first.ville",
            "first.prix",
            "messages",
        )
    )


def city_daily_kpis(feed: DataFrame) -> DataFrame:
    """Compute the count, mean price and mean area of deduplicated versions per day, city and transaction."""
    versions_df = feed.filter("annonce_id IS NOT NULL").select(VERSION_COLUMNS)
    # Adding zero normalizes -0.0 to 0.0; the state store would treat them as distinct keys.
    normalized_df = versions_df.withColumns(
        {"prix": F.col("prix") + 0.0, "surface": F.col("surface") + 0.0}
    )
    return (
        standardize_labels(_deduplicate_arrow_batches(normalized_df).dropDuplicates())
        .groupBy(F.col("modifie_le").cast("date").alias("day"), "ville", "transaction")
        .agg(
            F.count("*").alias("versions"),
            F.avg("prix").alias("avg_prix"),
            F.avg("surface").alias("avg_surface"),
        )
    )


def daily_quality(feed: DataFrame) -> DataFrame:
    """Count messages per arrival date: in total, with missing or invalid values, and over 24 hours late."""
    return feed.groupBy(F.col("recu_le").cast("date").alias("day")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.isnull("annonce_id")).alias("missing_id"),
        F.count_if(F.isnull(parse_iso_date(F.col("date_publication")))).alias(
            "bad_date"
        ),
        F.count_if(F.isnull("ville")).alias("missing_city"),
        F.count_if(has_invalid_price()).alias("bad_price"),
        F.count_if(F.expr("recu_le > modifie_le + INTERVAL 24 HOURS")).alias("late"),
    )


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch. Streaming `dropDuplicates` alone would shuffle all copies of a row to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


@dataclass(frozen=True)
class StreamingSummary:
    """A streaming aggregation whose results are upserted into a table."""

    name: str
    summarize: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]

    def start(
        self, feed: DataFrame, output: TableFolder, interval: str | None = None
    ) -> StreamingQuery:
        table = self._table(output)

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            table.update(batch_id, updates_df, self.keys)

        return start_foreach_batch(
            self.summarize(feed),
            upsert_batch,
            output,
            self.name,
            mode="update",
            interval=interval,
        )

    def read(self, output: TableFolder) -> DataFrame:
        """Read the summary as of the last completed batch."""
        return self._table(output).current(self.keys)

    def _table(self, output: TableFolder) -> BatchPartitionedTable:
        dtypes = self.summarize(create_literal_df(output.spark, [], FEED.schema)).dtypes
        return BatchPartitionedTable(
            output,
            self.name,
            ", ".join(f"{column} {dtype}" for column, dtype in dtypes),
        )


FIRST_MESSAGES = StreamingSummary("first_messages", first_messages, ["annonce_id"])
CITY_DAILY_KPIS = StreamingSummary(
    "city_daily_kpis", city_daily_kpis, ["day", "ville", "transaction"]
)
DAILY_QUALITY = StreamingSummary("daily_quality", daily_quality, ["day"])
