"""The end-to-end ETL job, from raw CSV files to a validated star schema."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zellige.errors import StageError
from zellige.functions.dates import normalize_to_iso_date
from zellige.plans.cleaning import run_cleaning
from zellige.plans.publishing import publish_tables
from zellige.plans.rules import STANDARD_RULES, Rules
from zellige.plans.schema import STAGING_TABLE
from zellige.plans.staging import load_staging, run_quality_gate, with_types
from zellige.plans.warehouse import load_warehouse
from zellige.sources.database import Database
from zellige.sources.tables import TableFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageReport:
    """The output row count and duration of a stage."""

    stage: str
    rows: int
    seconds: float


def run_etl(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    rules: Rules = STANDARD_RULES,
    *,
    strict: bool = False,
    date_pattern: str | None = None,
    database: Database | None = None,
) -> list[StageReport]:
    """Stage, clean and load the exports under `csv_folder`, and copy the tables to `database` if given.

    Each stage reads the previous stage's output and overwrites its own tables, so an interrupted job is
    safe to rerun. The first failure raises a `StageError` that names its stage. With `strict`, staged rows
    must pass the quality gate and no listing may be quarantined. `date_pattern` is the Spark datetime
    pattern for exports whose dates are not yyyy-MM-dd.
    """
    output = TableFolder(spark, output_folder)

    def run_staging() -> int:
        staged = load_staging(csv_folder, output)
        if strict:
            run_quality_gate(staged.rows, strict=True)
        return staged.count

    def read_staged_rows() -> DataFrame:
        df = with_types(output.read(STAGING_TABLE))
        if date_pattern is None:
            return df
        return df.withColumn(
            "date_publication",
            normalize_to_iso_date(F.col("date_publication"), date_pattern),
        )

    reports = [
        _run_timed_stage("staging", run_staging),
        _run_timed_stage(
            "cleaning", lambda: run_cleaning(read_staged_rows(), output, rules).count
        ),
        _run_timed_stage(
            "warehouse", lambda: load_warehouse(output, rules, strict).loaded
        ),
    ]
    if database is not None:
        reports.append(
            _run_timed_stage("database", lambda: publish_tables(output, database))
        )
    return reports


def _run_timed_stage(stage: str, run_stage: Callable[[], int]) -> StageReport:
    start_time = time.monotonic()
    try:
        row_count = run_stage()
    except Exception as error:
        raise StageError(stage, error) from error
    report = StageReport(stage, row_count, time.monotonic() - start_time)
    logger.info("%s: %d rows in %.1f s", stage, row_count, report.seconds)
    return report
