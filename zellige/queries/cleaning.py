"""Queries that run the full cleaning pipeline, or a single step of it, on the raw export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zellige.functions.logic import first_matching_label
from zellige.operators import duplicates, gaps, impute, ordering, outliers
from zellige.operators.joins import materialize_with_stats
from zellige.plans import cleaning, rules
from zellige.plans.rules import (
    LABEL_COLUMNS,
    OUTLIER_COLUMNS,
    ROOM_COLUMNS,
    INTEGER_COLUMNS,
)
from zellige.plans.schema import (
    DERIVED_COLUMNS,
    EXPORT,
    LISTING_COLUMNS,
    NUMERIC_COLUMNS,
)
from zellige.plans.staging import rename_source_file_column
from zellige.plans.warehouse import REQUIRED_FOR_LOAD
from zellige.queries import inputs
from zellige.sources.scratch import materialize


def clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full cleaning pipeline, write its table and CSV, and return the stored listings."""
    cleaned_table = cleaning.run_cleaning(
        inputs.read_export_as_stored(spark, data_dir), inputs.output(spark, output_dir)
    )
    return cleaned_table.rows.select(*EXPORT.columns, *DERIVED_COLUMNS)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by listing ID, keeping the first row in file order."""
    return cleaning.deduplicate_by_listing_id(inputs.read_export(spark, data_dir))


def duplicate_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every occurrence of a listing ID after the first as a duplicate."""
    flagged_df = duplicates.flag_duplicates(
        inputs.read_export(spark, data_dir), ["annonce_id"], "row_id"
    )
    return flagged_df.select("row_id", "annonce_id", "is_duplicate", "first_row_id")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping rows that differ in any listing column."""
    return duplicates.deduplicate_with_counts(
        inputs.read_export(spark, data_dir), LISTING_COLUMNS, "row_id"
    )


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with nulls in columns the warehouse requires, instead of imputing them."""
    return impute.drop_incomplete(
        inputs.read_export(spark, data_dir), [*REQUIRED_FOR_LOAD, "transaction", "prix"]
    )


def sort_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based row numbers ordered by publication date, nulls last."""
    df = inputs.read_export(spark, data_dir).select(
        "row_id", "annonce_id", "date_publication"
    )
    return ordering.add_row_numbers(
        df, [F.asc_nulls_last("date_publication"), "row_id"], "position", start=0
    )


def fill_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing publication dates with the latest date. An invalid date fails the job."""
    df = _flag_nulls(inputs.read_export(spark, data_dir), "date_publication")
    filled_df = impute.fill_nulls(
        df, "date_publication", impute.get_latest_date(df, "date_publication")
    )
    return _select_with_fill_flag(filled_df, "date_publication")


def forward_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill and backward-fill missing dates in file order."""
    df = inputs.read_export(spark, data_dir).select("row_id", "date_publication")
    filled_df = gaps.fill_from_neighbours(
        df,
        "date_publication",
        "row_id",
        forward="forward_date",
        backward="backward_date",
    )
    return filled_df.drop("date_publication").withColumn(
        "filled_date", F.coalesce("forward_date", "backward_date")
    )


def impute_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing neighbourhoods with the mode for each city."""
    df = _flag_nulls(inputs.read_export(spark, data_dir), "quartier")
    modes = materialize_with_stats(impute.compute_group_modes(df, "ville", "quartier"))
    return _select_with_fill_flag(
        impute.fill_from_groups(df, "ville", modes), "quartier", "ville"
    )


def impute_from_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing property types from a keyword in the first three words of the title."""
    df = _flag_nulls(inputs.read_export(spark, data_dir), "type_bien")
    return _select_with_fill_flag(rules.fill_type_from_title(df), "type_bien")


def impute_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing transaction types using a price threshold."""
    df = _flag_nulls(inputs.read_export(spark, data_dir), "transaction")
    return _select_with_fill_flag(
        rules.fill_transaction_from_price(df), "transaction", "prix"
    )


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing bedroom counts, bathroom counts and floors with the median for each property type."""
    df = inputs.read_export(spark, data_dir).select(
        "row_id", "type_bien", *ROOM_COLUMNS
    )
    return impute.fill_from_groups(
        df, "type_bien", impute.compute_group_medians(df, "type_bien", ROOM_COLUMNS)
    )


def impute_median_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing construction years with the city median, then the overall median, and record the source."""
    year_column = "annee_construction"
    df = rules.drop_year_without_city(inputs.read_export(spark, data_dir))
    cascade = impute.MedianCascade.fit(df, "ville", year_column)
    has_year = F.col(year_column).isNotNull()
    source = first_matching_label(
        {
            "given": F.col("was_given"),
            "city": F.col("known_in_city"),
            "overall": has_year,
        }
    )
    return (
        df.withColumn("was_given", has_year)
        .transform(cascade.fill_from_group)
        .withColumn("known_in_city", has_year)
        .transform(cascade.fill_remaining)
        .select("row_id", "ville", year_column, source.alias("source"))
    )


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the listings whose price, area or bedroom count is an outlier."""
    return outliers.drop_outliers(inputs.read_export(spark, data_dir), OUTLIER_COLUMNS)


def iqr_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values within the IQR fences without dropping any rows."""
    return outliers.flag_outliers(
        inputs.read_export(spark, data_dir), OUTLIER_COLUMNS
    ).drop(*LISTING_COLUMNS)


def iqr_flag_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices using IQR fences per city, property type and transaction, so rents are not compared with sales."""
    df = rules.standardize_labels(
        inputs.read_export(spark, data_dir).select("row_id", *LABEL_COLUMNS, "prix")
    )
    return outliers.flag_outliers_by_group(materialize(df), LABEL_COLUMNS, "prix").drop(
        *LISTING_COLUMNS
    )


def iqr_filter_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the outlier filter until convergence, recording the iteration in which each outlier was removed."""
    flagged_df = outliers.flag_outliers_iteratively(
        inputs.read_export(spark, data_dir), OUTLIER_COLUMNS, "removed_in_round"
    )
    return flagged_df.drop(*LISTING_COLUMNS)


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the spelling of the city, property type and transaction labels."""
    return rules.standardize_labels(
        inputs.read_export(spark, data_dir).select("row_id", *LABEL_COLUMNS)
    )


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the counts and derive unit price, age, price band, size band and calendar fields."""
    features_df = rules.derive_features(
        rules.standardize_labels(inputs.read_export(spark, data_dir))
    )
    return features_df.select("row_id", *INTEGER_COLUMNS, *DERIVED_COLUMNS)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric columns of the CSV export and count the invalid values coerced to null in each row."""
    non_null_count = sum(
        F.col(column).isNotNull().cast("bigint") for column in NUMERIC_COLUMNS
    )
    raw_df = rename_source_file_column(
        inputs.read_csv_export(spark, data_dir).numbered_rows()
    ).withColumn("texts", non_null_count)
    rejected_count = (F.col("texts") - non_null_count).alias("rejected_values")
    return rules.read_numbers(raw_df).select(
        "fichier", "position", *NUMERIC_COLUMNS, rejected_count
    )


def _flag_nulls(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn("was_null", F.isnull(column))


def _select_with_fill_flag(
    rows: DataFrame, column: str, *extra_columns: str
) -> DataFrame:
    return rows.select(
        "row_id",
        *extra_columns,
        column,
        (F.col("was_null") & F.col(column).isNotNull()).alias("filled")
    )
