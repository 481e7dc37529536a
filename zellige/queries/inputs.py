"""Helpers for reading query inputs and resolving output folders."""

from pyspark.sql import DataFrame, SparkSession

from zellige.operators.columns import normalize_columns
from zellige.plans.schema import EXPORT, FEED, REGIONS, SUBMISSIONS
from zellige.plans.star import Star
from zellige.sources.csv_reader import CsvRecords, parse_table_records
from zellige.sources.scratch import new_scratch_path
from zellige.sources.tables import Table, TableFolder

CSV_RECORDS = Table(
    "annonces_csv", {"fichier": "string", "rang": "bigint", "contenu": "string"}
)


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full export: `row_id` and the listing columns, parsed but not cleaned."""
    return TableFolder(spark, data_dir).read(EXPORT)


def read_export_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full export with its stored columns, for jobs that validate them or pass them through."""
    return normalize_columns(TableFolder(spark, data_dir).read(EXPORT.name))


def read_csv_export(spark: SparkSession, data_dir: str) -> CsvRecords:
    """Read the raw CSV export, stored as one text record per row."""
    return parse_table_records(
        TableFolder(spark, data_dir).read(CSV_RECORDS), *CSV_RECORDS.columns
    )


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed, where each message is a full snapshot of one listing."""
    return TableFolder(spark, data_dir).read(FEED)


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new listings pending moderation, which have the same columns as the export."""
    return TableFolder(spark, data_dir).read(SUBMISSIONS)


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analysts' city-to-region lookup table."""
    return TableFolder(spark, data_dir).read(REGIONS)


def star(spark: SparkSession, data_dir: str) -> Star:
    """Read the warehouse star schema written by previous loads."""
    return Star.stored(TableFolder(spark, data_dir))


def output(spark: SparkSession, output_dir: str | None) -> TableFolder:
    """Return the given output folder, defaulting to a new scratch folder."""
    return TableFolder(spark, output_dir or new_scratch_path(spark, "output"))
