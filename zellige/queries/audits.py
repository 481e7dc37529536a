"""Audit reports on how cleaning and loading would affect the export and which issues they would miss."""

from pyspark.sql import DataFrame, SparkSession

from zellige.operators.duplicates import find_conflicts
from zellige.plans import audits
from zellige.plans.changes import compute_distribution_drift
from zellige.plans.cleaning import clean
from zellige.plans.schema import LISTING_COLUMNS
from zellige.plans.warehouse import select_loadable_listings
from zellige.queries import inputs
from zellige.sources.scratch import materialize_and_clean_up


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate listing ids and their conflicting columns, where keeping the first row loses data."""
    key, *compared_columns = LISTING_COLUMNS
    return find_conflicts(
        inputs.read_export(spark, data_dir), key, compared_columns, "row_id"
    )


def relisting_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings of the same property reposted under new ids, which deduplication by id misses."""
    return materialize_and_clean_up(
        spark,
        lambda: audits.find_relisting_clusters(inputs.read_export(spark, data_dir)),
    )


def label_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw spelling of each standardized label."""
    return audits.audit_label_spellings(inputs.read_export(spark, data_dir))


def city_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for city names that remain unmatched after standardization."""
    return audits.suggest_city_aliases(
        inputs.read_export(spark, data_dir), inputs.read_regions(spark, data_dir)
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and dropped at each cleaning and loading stage."""
    return materialize_and_clean_up(
        spark, lambda: audits.count_rows_by_stage(inputs.read_export(spark, data_dir))
    )


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load outcome of each raw row, with the reason for any exclusion."""
    return materialize_and_clean_up(
        spark, lambda: audits.audit_row_outcomes(inputs.read_export(spark, data_dir))
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the cleaning job imputes in each column."""
    return materialize_and_clean_up(
        spark, lambda: audits.audit_imputation(inputs.read_export(spark, data_dir))
    )


def outlier_loss_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that the global outlier filter removes from each segment."""
    return materialize_and_clean_up(
        spark,
        lambda: audits.count_outliers_by_segment(inputs.read_export(spark, data_dir)),
    )


def property_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that the standard load links to a property with a different floor, bathroom count or year."""
    return materialize_and_clean_up(
        spark,
        lambda: audits.find_property_key_mismatches(
            inputs.read_export(spark, data_dir)
        ),
    )


def export_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the cleaned export and the warehouse it would replace."""
    star = inputs.star(spark, data_dir)
    export_df = inputs.read_export(spark, data_dir)
    return materialize_and_clean_up(
        spark,
        lambda: compute_distribution_drift(
            star, select_loadable_listings(clean(export_df))
        ),
    )
