"""Data profiling queries for an export's shape, types, distributions and extreme values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zellige.operators import outliers, profile, sketches
from zellige.operators.constraints import union_all
from zellige.operators.ordering import get_top_n, get_head_and_tail
from zellige.plans.rules import OUTLIER_COLUMNS
from zellige.plans.schema import LISTING_COLUMNS, NUMERIC_COLUMNS
from zellige.queries import inputs


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's shape and each column's type and non-null count."""
    return profile.describe_columns(inputs.read_export(spark, data_dir).drop("row_id"))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profile.describe_numeric_columns(
        inputs.read_export(spark, data_dir), NUMERIC_COLUMNS
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values and report the non-numeric values."""
    return profile.infer_types(
        inputs.read_csv_export(spark, data_dir).rows(), LISTING_COLUMNS
    )


def unique_values(
    spark: SparkSession, data_dir: str, column: str = "etage"
) -> DataFrame:
    """Return the distinct values of a column (floor by default) in order of first appearance."""
    return profile.distinct_in_order(
        inputs.read_export(spark, data_dir), column, "row_id"
    )


def value_counts(
    spark: SparkSession, data_dir: str, column: str = "nb_salles_bain"
) -> DataFrame:
    """Count listings per value of a column (bathroom count by default), most frequent first."""
    return profile.compute_value_counts(inputs.read_export(spark, data_dir), column)


def top_k_frequent(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most frequent prices, to identify placeholder values and common asking prices."""
    return profile.compute_value_counts(
        inputs.read_export(spark, data_dir), "prix", count
    )


def head_tail_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first and last `count` rows of the export in file order."""
    return get_head_and_tail(inputs.read_export(spark, data_dir), "row_id", count)


def bottom_k(spark: SparkSession, data_dir: str, count: int = 30) -> DataFrame:
    """Return the last `count` rows by descending area, with nulls last ('all') and with nulls excluded ('known')."""
    areas_df = inputs.read_export(spark, data_dir).select("row_id", "surface")
    selection_order = [F.asc_nulls_first("surface"), F.desc("row_id")]
    display_order = [F.desc_nulls_last("surface"), "row_id"]
    return union_all(
        get_top_n(df, selection_order, count, numbered_by=display_order).select(
            F.lit(scope).alias("scope"), "*"
        )
        for scope, df in {
            "all": areas_df,
            "known": areas_df.filter("surface IS NOT NULL"),
        }.items()
    )


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR fences for price, area and bedroom count."""
    return outliers.fences_to_table(
        spark,
        outliers.compute_fences(inputs.read_export(spark, data_dir), OUTLIER_COLUMNS),
    )


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences in a single scan, with a rank error of at most 0.1%."""
    return sketches.estimate_fences(
        inputs.read_export(spark, data_dir), OUTLIER_COLUMNS, rank_error=0.001
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to size dimension tables and detect duplicate IDs."""
    return sketches.estimate_distinct(
        inputs.read_export(spark, data_dir), LISTING_COLUMNS
    )


def approx_frequent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which prices occur in at least 0.5% of listings, without counting every distinct price."""
    return sketches.estimate_frequent_numbers(
        inputs.read_export(spark, data_dir), "prix", min_share=0.005, error=0.001
    )
