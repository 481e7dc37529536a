"""Helpers for running streaming queries and writing each micro-batch's output exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zellige.operators.columns import create_literal_df, require_columns
from zellige.operators.duplicates import deduplicate
from zellige.session import setting_by_default
from zellige.sources import files
from zellige.sources.scratch import scratch_scope
from zellige.sources.tables import Table, TableFolder

FILES_PER_BATCH = 1_000

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table partitioned by batch ID. A replayed batch overwrites only its own partition."""

    folder: TableFolder
    name: str
    schema: str
    full_copy_every: int = 100

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.parquet(self._path(batch_id), mode="overwrite")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch was fully written."""
        return files.is_write_complete(self.folder.spark, self._path(batch_id))

    def batches(self) -> list[int]:
        """Return the completed batch IDs. Batches are written sequentially, so only the last can be incomplete."""
        batch_ids = files.list_numeric_suffixes(
            self.folder.spark, self.folder.path(self.name), "batch="
        )
        return batch_ids if not batch_ids or self.has(batch_ids[-1]) else batch_ids[:-1]

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        return self._read(self.batches() if batch_ids is None else batch_ids).drop(
            "batch"
        )

    def add(
        self,
        batch_id: int,
        df: DataFrame,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append a batch, periodically compacting all rows so far with `fold` to keep reads cheap."""
        if batch_id > 0 and batch_id % self.full_copy_every == 0:
            previous_df = self._read(self._since_full_copy(batch_id - 1))
            df = fold(
                previous_df.unionByName(df.withColumn("batch", F.lit(batch_id)))
            ).drop("batch")
        self.write(batch_id, df)

    def as_of(self, batch_id: int) -> DataFrame:
        """Read a table written with `add` as of `batch_id`, scanning at most `full_copy_every` partitions."""
        return self.read(self._since_full_copy(batch_id))

    def last_batch(self) -> int:
        """Return the last completed batch ID, or -1 if there is none."""
        return max(self.batches(), default=-1)

    def update(self, batch_id: int, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert a batch's changed rows, superseding earlier rows with the same `keys`."""
        self.add(batch_id, updates_df, lambda df: _get_latest_records(df, keys))

    def current(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest record for each key in a table written with `update`."""
        return _get_latest_records(
            self._read(self._since_full_copy(self.last_batch())), keys
        )

    def _since_full_copy(self, batch_id: int) -> range:
        return range(max(batch_id - batch_id % self.full_copy_every, 0), batch_id + 1)

    def _path(self, batch_id: int) -> str:
        return f"{self.folder.path(self.name)}/batch={batch_id}"

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return create_literal_df(spark, [], schema)
        reader = spark.read.schema(schema).option(
            "basePath", self.folder.path(self.name)
        )
        return reader.parquet(*map(self._path, batch_ids))


def stream_table(
    folder: TableFolder, table: Table, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a table as a stream using its declared schema, picking up new files as they are added.

    Files present at startup must contain all declared columns.
    """
    # A file stream accepts a directory or a glob but not a single file, and a table may be a file or a directory.
    path_prefix = files.escape_glob(folder.require(table.name).removesuffix(".parquet"))
    if (
        not folder.spark.read.schema(table.schema)
        .parquet(f"{path_prefix}.parquet")
        .isEmpty()
    ):
        require_columns(
            [name.lower() for name in folder.read(table.name).columns], table.columns
        )
    reader = folder.spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{path_prefix}[.]parquet")


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: TableFolder,
    name: str,
    *,
    mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch: every `interval` if set, else until available input is consumed."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(output.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_in_scratch_scope)
        .outputMode(mode)
        .trigger(**trigger)
    )
    # Default to RocksDB because, without a watermark, state outgrows the JVM heap.
    with setting_by_default(
        stream_df.sparkSession, _STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER
    ):
        return writer.start(checkpointLocation=f"{output.root}/checkpoints/{name}")


def _get_latest_records(updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return deduplicate(updates_df, keys, [F.desc("batch")]).drop("batch")
