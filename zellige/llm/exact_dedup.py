"""Incremental exact deduplication of document batches against a persistent digest index."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zellige.errors import ConfigurationError, MissingInputError
from zellige.llm.documents import select_texts_by_id
from zellige.operators.joins import lookup_join
from zellige.session import setting_by_default
from zellige.sources import files
from zellige.sources.scratch import materialize, materialize_and_clean_up

_FOLDER_PREFIX = "buckets-"
# Lets a sort-merge join reuse the on-disk sort order when each bucket has a single file.
_BUCKETED_SCAN_ORDERING_KEY = "spark.sql.legacy.bucketedTableScan.outputOrdering"


@dataclass(frozen=True)
class DigestIndex:
    """A persistent index that maps the SHA-256 of every text seen so far to the id of the retained document.

    It is stored as a Parquet table bucketed and sorted by digest. Each batch is shuffled into matching
    buckets for a sort-merge join, so the index is never shuffled however large it grows. The first batch
    fixes the number of `buckets`, which defaults to the session's shuffle partition count. Allow one per
    few million expected texts, or rebucket later with `compact_into`. Do not add batches concurrently.
    """

    spark: SparkSession
    path: str
    buckets: int | None = None

    def add(self, docs: DataFrame) -> DataFrame:
        """Flag duplicates in a batch and append its new digests to the index.

        Returns one row per document with `doc_id`, `keep_id` (the document retained for its text),
        `group_size` (the number of documents in the batch with that text), `kept` and `text_sha256`.
        An already indexed document takes precedence; otherwise the largest id is retained. The operation
        is idempotent: retrying a batch after a failure returns the same result and appends no duplicates.

        Full texts are compared byte for byte, treating null as empty. Rows with a null id are dropped,
        duplicate ids resolve to the row with the greatest text, and other columns are ignored.
        An empty batch returns no rows.
        """
        with self.as_table() as table_name:
            return materialize_and_clean_up(
                self.spark, lambda: self._add(docs, table_name)
            )

    def compact_into(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to `path` with one sorted file per bucket. `path` must not already contain an index.

        Every batch adds a file to each bucket, and multi-file buckets are re-sorted on every join; the
        compacted copy needs no sort. It is staged and only published once complete, so an interrupted run
        can be retried and never causes indexed texts to be treated as new. The source index is unchanged.
        """
        if files.list_numeric_suffixes(self.spark, path, _FOLDER_PREFIX):
            raise ConfigurationError(f"{path} already holds an index")
        if not files.list_numeric_suffixes(self.spark, self.path, _FOLDER_PREFIX):
            raise MissingInputError(f"{self.path} holds no index")
        buckets = buckets or self._bucket_count()
        staging_path = f"{path}/draft-{uuid.uuid4().hex}"
        with self.as_table() as source, _temporary_bucketed_table(
            self.spark, staging_path, buckets
        ) as target:
            # Spark would optimise away a plain repartition by digest and then disable the bucketed scan.
            bucketed_df = self.spark.table(source).repartitionById(
                buckets, F.pmod(F.hash("digest"), F.lit(buckets))
            )
            bucketed_df.write.insertInto(target)
        files.rename(self.spark, staging_path, f"{path}/{_FOLDER_PREFIX}{buckets}")
        return DigestIndex(self.spark, path, buckets)

    def as_table(self) -> AbstractContextManager[str]:
        """Temporarily register the index in the catalog so Spark sees its bucketing, and yield the table name."""
        buckets = self._bucket_count()
        return _temporary_bucketed_table(
            self.spark, f"{self.path}/{_FOLDER_PREFIX}{buckets}", buckets
        )

    def merged_with(self, table_name: str, digests: DataFrame, how: str) -> DataFrame:
        """Sort-merge join distinct `digests` with the index, bucket by bucket."""
        bucketed_df = digests.repartition(self._bucket_count(), "digest")
        return bucketed_df.join(
            self.spark.table(table_name).hint("merge"), "digest", how
        )

    def _bucket_count(self) -> int:
        stored_counts = files.list_numeric_suffixes(
            self.spark, self.path, _FOLDER_PREFIX
        )
        if not stored_counts:
            return self.buckets or int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
        if self.buckets not in (None, stored_counts[0]):
            raise ConfigurationError(
                f"the index at {self.path} has {stored_counts[0]} buckets, not {self.buckets}"
            )
        return stored_counts[0]

    def _add(self, docs: DataFrame, table_name: str) -> DataFrame:
        digests = materialize(
            select_texts_by_id(docs).select(
                "doc_id", F.unhex(F.sha2("text", 256)).alias("digest")
            )
        )
        digest_groups = materialize(
            digests.groupBy("digest").agg(
                F.max("doc_id").alias("largest_id"), F.count("*").alias("group_size")
            )
        )
        # Each task writes one bucket, so a batch adds one sorted file per bucket.
        self.merged_with(table_name, digest_groups, "left_anti").select(
            "digest", "largest_id"
        ).write.insertInto(table_name)

        indexed_groups = self.merged_with(table_name, digest_groups, "inner")
        duplicate_groups = materialize(
            indexed_groups.filter("group_size > 1 OR keep_id != largest_id").drop(
                "largest_id"
            )
        )
        keep_id = F.coalesce("keep_id", "doc_id")
        return lookup_join(
            digests, duplicate_groups, ["digest"], spread_by=["doc_id"]
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


@contextmanager
def _temporary_bucketed_table(
    spark: SparkSession, folder: str, buckets: int
) -> Iterator[str]:
    table_name = f"digest_index_{uuid.uuid4().hex}"
    spark.sql(
        f"""CREATE TABLE {table_name} (digest binary, keep_id bigint) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION :location""",
        {"location": files.qualify_path(spark, folder)},
    )
    try:
        with setting_by_default(spark, _BUCKETED_SCAN_ORDERING_KEY, "true"):
            yield table_name
    finally:
        # The table is external, so dropping it does not delete its files.
        spark.sql(f"DROP TABLE {table_name}")
