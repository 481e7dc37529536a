"""Audit reports on the data that cleaning and loading drop, impute or mismatch in an export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.functions.dates import parse_iso_date
from zellige.functions.logic import first_matching_label
from zellige.operators.columns import COLUMN_NAME, aggregate_to_rows
from zellige.operators.fuzzy import fuzzy_match_names
from zellige.operators.joins import lookup_join, materialize_with_stats
from zellige.operators.linkage import cluster_near_duplicates
from zellige.operators.outliers import within_all_fences
from zellige.plans.cleaning import (
    CleaningPlan,
    clean,
    deduplicate_by_listing_id,
    plan_cleaning,
)
from zellige.plans.rules import (
    LABEL_COLUMNS,
    MAIN_PROPERTY_ATTRIBUTES,
    STANDARD_RULES,
    INTEGER_COLUMNS,
    Rules,
    standardize_label,
    standardize_labels,
)
from zellige.plans.schema import DIM_PROPERTY
from zellige.plans.warehouse import (
    REQUIRED_FOR_LOAD,
    build_listing_dimension,
    select_loadable_listings,
)
from zellige.sources.scratch import materialize

AUDITED_IMPUTATION_COLUMNS = [
    "date_publication",
    "quartier",
    "type_bien",
    "transaction",
    *INTEGER_COLUMNS,
]
PROPERTY_MATCH_COLUMNS = [
    "ville",
    "quartier",
    "transaction",
    *MAIN_PROPERTY_ATTRIBUTES,
    "annee_construction",
]


def audit_row_outcomes(export: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return `row_id, annonce_id, outcome, cause` per raw row; `cause` is the column that determined the outcome."""
    outcomes = _judge(plan_cleaning(export, rules))
    is_duplicate = F.isnull("outcome")
    return (
        export.select("row_id", "annonce_id")
        .join(outcomes, "row_id", "left")
        .withColumns(
            {
                "outcome": F.when(is_duplicate, "duplicate").otherwise(
                    F.col("outcome")
                ),
                "cause": F.when(is_duplicate, "annonce_id").otherwise(F.col("cause")),
            }
        )
    )


def count_rows_by_stage(export: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return a single-row summary of how many rows are staged, removed by each step, and loaded."""
    staged_count = export.count()
    return _judge(plan_cleaning(export, rules)).selectExpr(
        f"{staged_count}L AS staged",
        f"{staged_count}L - count(*) AS duplicates",
        "count_if(outcome = 'outlier') AS outliers",
        "count_if(outcome <> 'outlier') AS cleaned",
        "count_if(outcome = 'quarantined') AS quarantined",
        "count_if(outcome = 'loaded') AS loaded",
    )


def audit_imputation(export: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Count each imputed column's nulls before and after imputation, and its filled or overwritten values.

    The original values pass through cleaning as extra columns, so the comparison needs no join.
    """

    def build_metrics(before: Column, after: Column) -> dict[str, Column]:
        return {
            "row_count": F.count("*"),
            "nulls_before": F.count_if(before.isNull()),
            "filled": F.count_if(before.isNull() & after.isNotNull()),
            "overwritten": F.count_if(before.isNotNull() & ~before.eqNullSafe(after)),
            "nulls_after": F.count_if(after.isNull()),
        }

    with_originals = export.withColumns(
        {f"given_{column}": F.col(column) for column in AUDITED_IMPUTATION_COLUMNS}
    )
    metrics = {
        column: build_metrics(F.col(f"given_{column}"), F.col(column))
        for column in AUDITED_IMPUTATION_COLUMNS
    }
    return aggregate_to_rows(
        plan_cleaning(with_originals, rules).imputed, COLUMN_NAME, metrics
    )


def count_outliers_by_segment(
    export: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count the listings outside each column's global outlier fences, per property type and transaction."""
    plan = plan_cleaning(export, rules)
    outlier_counts = [
        F.count_if(~fences.admit(column)).alias(f"{column}_failed")
        for column, fences in plan.fences.items()
    ]
    return (
        standardize_labels(plan.imputed)
        .groupBy("type_bien", "transaction")
        .agg(
            F.count("*").alias("listings"),
            *outlier_counts,
            F.count_if(~within_all_fences(plan.fences)).alias("removed"),
        )
        .withColumn("removed_share", F.col("removed") / F.col("listings"))
    )


def find_property_key_mismatches(
    export: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find listings that would get the wrong property key if joined on type, area and bedrooms alone."""
    listings = select_loadable_listings(clean(export, rules))
    members = build_listing_dimension(listings, DIM_PROPERTY)
    first_matches = members.groupBy(MAIN_PROPERTY_ATTRIBUTES).agg(
        F.min("bien_id").alias("first_bien_id"), F.count("*").alias("candidates")
    )
    with_first_match = lookup_join(
        members,
        materialize_with_stats(first_matches),
        MAIN_PROPERTY_ATTRIBUTES,
        nulls_match=True,
    )
    mismatched = materialize(with_first_match.filter("bien_id <> first_bien_id"))
    return lookup_join(
        listings, mismatched, DIM_PROPERTY.attributes, how="inner", nulls_match=True
    ).select(
        "annonce_id",
        "first_bien_id",
        F.col("bien_id").alias("own_bien_id"),
        "candidates",
    )


def audit_label_spellings(export: DataFrame) -> DataFrame:
    """Return each raw spelling's standard label, row count and share of that label, per label column."""
    raw_label = F.col("raw_label")
    label_keys = [COLUMN_NAME, "standard_label"]
    standardized = F.coalesce(
        *(
            F.when(F.col(COLUMN_NAME) == c, standardize_label(c, raw_label))
            for c in LABEL_COLUMNS
        )
    )
    spellings = materialize(
        export.unpivot([], LABEL_COLUMNS, COLUMN_NAME, "raw_label")
        .filter(raw_label.isNotNull())
        .groupBy(COLUMN_NAME, raw_label)
        .agg(standardized.alias("standard_label"), F.count("*").alias("row_count"))
    )
    totals = spellings.groupBy(label_keys).agg(F.sum("row_count").alias("label_rows"))
    share = F.col("row_count") / F.col("label_rows")
    return (
        lookup_join(spellings, totals, label_keys)
        .withColumn("share", share)
        .drop("label_rows")
    )


def suggest_city_aliases(
    export: DataFrame, regions: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return the standardised cities missing from `regions`, each with its row count and closest fuzzy match."""
    known_cities = regions.select("ville")
    unmatched = (
        standardize_labels(export.groupBy("ville").count())
        .groupBy("ville")
        .agg(F.sum("count").alias("row_count"))
        .transform(materialize)
        .filter(F.col("ville") != "")
        .join(known_cities, "ville", "left_anti")
    )
    return fuzzy_match_names(unmatched, "ville", known_cities, max_distance)


def find_relisting_clusters(
    export: DataFrame, max_days: int = 30, tolerance_divisor: int = 20
) -> DataFrame:
    """Return `row_id, annonce_id, cluster_id, cluster_size`, clustering properties relisted under new ids.

    Two listings are linked if they describe the same property and are close in date and price.
    """
    listings = materialize(
        standardize_labels(deduplicate_by_listing_id(export)).select(
            "row_id", "annonce_id", "date_publication", "prix", *PROPERTY_MATCH_COLUMNS
        )
    )
    date = parse_iso_date(F.col("date_publication"))
    clustered = cluster_near_duplicates(
        listings,
        "row_id",
        PROPERTY_MATCH_COLUMNS,
        date,
        "prix",
        max_days,
        tolerance_divisor,
    )
    return clustered.select("row_id", "annonce_id", "cluster_id", "cluster_size")


def _judge(plan: CleaningPlan) -> DataFrame:
    """Classify each deduplicated row as outlier, quarantined or loaded, returning `row_id, outcome, cause`."""
    outlier_column = first_matching_label(
        {column: ~fences.admit(column) for column, fences in plan.fences.items()}
    )
    null_column = first_matching_label(
        {column: F.isnull(column) for column in REQUIRED_FOR_LOAD}
    )
    outcome = (
        F.when(outlier_column.isNotNull(), "outlier")
        .when(null_column.isNotNull(), "quarantined")
        .otherwise("loaded")
    )
    return plan.imputed.select(
        "row_id",
        outcome.alias("outcome"),
        F.coalesce(outlier_column, null_column).alias("cause"),
    )
