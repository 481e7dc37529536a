"""Data quality checks for the staged export and the warehouse. With `strict`, any violation raises an error."""

from pyspark.sql import DataFrame, SparkSession

from zellige.plans import checks
from zellige.plans.repair import repair_warehouse
from zellige.plans.schema import EXPORT, FACT, STAR_TABLES
from zellige.plans.staging import run_quality_gate
from zellige.queries import inputs
from zellige.sources.tables import TableFolder


def staging_quality_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the staged rows before they are loaded into the warehouse."""
    return run_quality_gate(inputs.read_export_as_stored(spark, data_dir), strict)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight post-load consistency checks on the warehouse."""
    return checks.quality_report(inputs.star(spark, data_dir))


def enforce_not_null(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Split the warehouse tables into valid rows and NOT NULL violations, and report the violations."""
    return checks.separate_incomplete_rows(
        inputs.star(spark, data_dir), inputs.output(spark, output_dir), strict
    )


def enforce_primary_key(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report null or duplicate primary keys in the warehouse and the incoming export."""
    star = inputs.star(spark, data_dir)
    export_df = inputs.read_export(spark, data_dir)
    keys_by_table = {
        table.name: star.read(table).select(table.key) for table in STAR_TABLES
    }
    return checks.primary_key_violations(
        {**keys_by_table, EXPORT.name: export_df.select("annonce_id")}, strict
    )


def enforce_foreign_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report foreign keys in the fact table that have no matching dimension row."""
    return checks.foreign_key_violations(inputs.star(spark, data_dir), strict)


def check_derived_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored unit prices, bands and ages that are inconsistent with their source columns."""
    return checks.stale_derived_values(inputs.star(spark, data_dir))


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dimension members that no fact references, such as those left by upserts and first-match lookups."""
    return checks.unused_members(inputs.star(spark, data_dir))


def warehouse_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the warehouse that satisfies its constraints, and return its fact table."""
    return repair_warehouse(
        TableFolder(spark, data_dir), inputs.output(spark, output_dir)
    ).read(FACT)
