"""Stage 1: load raw CSV exports into the staging table, with optional data quality checks."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zellige.functions.text import is_blank
from zellige.operators.columns import aggregate_to_rows, quoted, require_columns
from zellige.operators.constraints import assert_no_violations
from zellige.operators.profile import apply_inferred_types
from zellige.plans.rules import has_invalid_price, read_numbers
from zellige.plans.schema import EXPORT, LISTING_COLUMNS, QUARANTINE, STAGING_TABLE
from zellige.session import run_concurrently
from zellige.sources.csv_reader import CsvRecords, read_exports
from zellige.sources.scratch import scratch_scope
from zellige.sources.tables import TableFolder, WriteResult

logger = logging.getLogger(__name__)

OVERLONG_TABLE = "overlong_records"

_NOT_BLANK_RULES = {
    "missing_id": "annonce_id",
    "missing_date": "date_publication",
    "missing_city": "ville",
    "missing_type": "type_bien",
    "missing_transaction": "transaction",
}


def read_listing_records(spark: SparkSession, paths: Sequence[str]) -> CsvRecords:
    """Read CSV exports and validate that all listing columns are present."""
    records = read_exports(spark, paths)
    require_columns(records.columns, LISTING_COLUMNS)
    return records


def rename_source_file_column(df: DataFrame) -> DataFrame:
    """Rename the source file column to match the staging schema."""
    return df.withColumnRenamed("export", "fichier")


def load_staging(csv_folder: str, output: TableFolder) -> WriteResult:
    """Overwrite the staging table with the records in `csv_folder` as strings, quarantining overlong records."""
    return _load(csv_folder, output, STAGING_TABLE, lambda staged: staged)


def with_types(staged: DataFrame) -> DataFrame:
    """Convert staged rows to the export schema, keeping any extra columns with inferred types."""
    extra_columns = [
        column
        for column in staged.columns
        if column not in (*EXPORT.columns, "fichier", "position")
    ]
    return apply_inferred_types(read_numbers(staged), extra_columns).select(
        *EXPORT.columns, *map(quoted, extra_columns)
    )


def import_listings(csv_folder: str, output: TableFolder) -> WriteResult:
    """Import CSV files, overwriting the typed export in `output` that profiles, audits and models read.

    No cleaning is applied, except that invalid numeric values become null. Overlong records are quarantined.
    """
    return _load(csv_folder, output, EXPORT.name, with_types)


def run_quality_gate(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Return `rule, violations, rows_checked, passed` for eight quality rules. Raise on any violation if `strict`."""
    require_columns(staged.columns, LISTING_COLUMNS)
    distinct_id_count = (
        staged.select("annonce_id").dropna().distinct().agg(F.count("*")).scalar()
    )
    violation_counts = {
        **{
            rule: F.count_if(is_blank(F.col(column)))
            for rule, column in _NOT_BLANK_RULES.items()
        },
        "repeated_id": F.count("annonce_id") - distinct_id_count,
        "invalid_price": F.count_if(has_invalid_price()),
        "invalid_surface": F.count_if(F.isnull("surface") | (F.col("surface") <= 0)),
    }
    metrics = {
        rule: {"violations": count, "rows_checked": F.count("*")}
        for rule, count in violation_counts.items()
    }
    report_df = aggregate_to_rows(read_numbers(staged), "rule", metrics).withColumn(
        "passed", F.col("violations") == 0
    )
    if strict:
        assert_no_violations(
            report_df.filter("NOT passed").select("rule", "violations"),
            "the staged rows break quality rules",
        )
    return report_df


def _load(
    csv_folder: str,
    output: TableFolder,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> WriteResult:
    spark = output.spark
    with scratch_scope(spark):
        records = read_listing_records(spark, [csv_folder])
        df = transform(rename_source_file_column(records.numbered_rows()))
        write_result, quarantine_result = run_concurrently(
            spark,
            lambda: output.replace(table_name, df),
            lambda: output.subfolder(QUARANTINE).replace(
                OVERLONG_TABLE, rename_source_file_column(records.overlong())
            ),
        )
    logger.info(
        "%d rows stored in %s, %d over-long records quarantined",
        write_result.count,
        table_name,
        quarantine_result.count,
    )
    return write_result
