"""Incremental ingestion of CSV exports from a landing folder into the staging table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zellige.errors import MissingInputError
from zellige.plans.schema import LISTING_COLUMNS, QUARANTINE, STAGING_TABLE
from zellige.plans.staging import (
    OVERLONG_TABLE,
    read_listing_records,
    rename_source_file_column,
)
from zellige.session import run_concurrently
from zellige.sources import files
from zellige.sources.tables import TableFolder
from zellige.streaming.batches import (
    FILES_PER_BATCH,
    BatchPartitionedTable,
    start_foreach_batch,
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class StagingStream:
    """Appends the records of each new file to the staging table exactly once.

    The stream only discovers new files; the batch CSV reader parses them. This way headers are
    validated against the listing columns, and large files are still split across tasks.
    """

    def __init__(self, output: TableFolder):
        self._output = output
        staged_schema = ", ".join(
            f"{column} string" for column in ["fichier", *LISTING_COLUMNS]
        )
        self.staged = BatchPartitionedTable(output, STAGING_TABLE, staged_schema)
        self.overlong = BatchPartitionedTable(
            output.subfolder(QUARANTINE),
            OVERLONG_TABLE,
            "fichier string, record string",
        )

    def start(
        self,
        csv_folder: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Watch `csv_folder` for new files. Files must be fully written before they are moved into it."""
        spark = self._output.spark
        if not files.exists(spark, csv_folder):
            raise MissingInputError(f"the CSV input {csv_folder} does not exist")
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        )
        new_files_df = (
            reader.load(csv_folder, "binaryFile", _FILE_SCHEMA)
            .filter("length > 0")
            .select("path")
        )
        return start_foreach_batch(
            new_files_df,
            self.stage_batch,
            self._output,
            STAGING_TABLE,
            interval=interval,
        )

    def stage_batch(self, new_files_df: DataFrame, batch_id: int) -> None:
        """Stage the files listed in `new_files_df`, which holds at most `files_per_batch` paths."""
        spark = self._output.spark
        if paths := [path for (path,) in new_files_df.collect()]:
            records = read_listing_records(spark, paths)
            run_concurrently(
                spark,
                lambda: self.staged.write(
                    batch_id, rename_source_file_column(records.rows())
                ),
                lambda: self.overlong.write(
                    batch_id, rename_source_file_column(records.overlong())
                ),
            )
