"""The second stage: deduplicate, impute, drop outliers, standardise labels and derive features.

The order matters. Statistics are grouped by raw spelling, because labels are standardised later.
Property types inferred from titles count towards the medians. Outlier fences are computed on the
imputed values before rounding, with sales and rentals pooled.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from zellige.operators.columns import normalize_columns, require_columns
from zellige.operators.duplicates import deduplicate
from zellige.operators.impute import (
    MedianCascade,
    fill_from_groups,
    fill_nulls,
    compute_group_medians,
    compute_group_modes,
    get_latest_date,
)
from zellige.operators.outliers import Fences, compute_fences, within_all_fences
from zellige.operators.profile import count_combinations
from zellige.plans.rules import (
    ROOM_COLUMNS,
    STANDARD_RULES,
    Rules,
    derive_features,
    drop_year_without_city,
    fill_transaction_from_price,
    fill_type_from_title,
    read_numbers,
    standardize_labels,
)
from zellige.plans.schema import CLEANED_TABLE, EXPORT
from zellige.session import run_concurrently
from zellige.sources.csv_writer import write_csv
from zellige.sources.scratch import materialize, scratch_scope
from zellige.sources.tables import TableFolder, WriteResult

logger = logging.getLogger(__name__)

# Lineage and load-order columns, which are excluded from exports.
UNDATED_FLAG = "was_undated"
HELPER_COLUMNS = ("row_id", "fichier", "position", UNDATED_FLAG)


@dataclass(frozen=True)
class CleaningPlan:
    """Deduplicated, imputed listings with their row count and outlier fences."""

    imputed: DataFrame
    listings: int
    fences: dict[str, Fences]
    rules: Rules

    def cleaned(self) -> DataFrame:
        """Drop outliers, standardise labels and add the derived columns."""
        return derive_features(
            standardize_labels(self.imputed.filter(within_all_fences(self.fences))),
            self.rules,
        )


def deduplicate_by_listing_id(export: DataFrame) -> DataFrame:
    """Keep the first row for each listing id, in file order."""
    return deduplicate(export, ["annonce_id"], ["row_id"])


def plan_cleaning(export: DataFrame, rules: Rules = STANDARD_RULES) -> CleaningPlan:
    """Deduplicate an export and compute the statistics needed for cleaning. Extra columns pass through.

    Deduplication is the only full-row shuffle. Its result is materialised, so that each statistic reads
    only the columns it needs. An invalid date raises here, before any table is overwritten.
    """
    export = normalize_columns(export)
    require_columns(export.columns, EXPORT.columns)
    observation = Observation()
    deduplicated = materialize(
        deduplicate_by_listing_id(export)
        .transform(read_numbers)
        .transform(fill_type_from_title)
        .transform(fill_transaction_from_price, rules)
        .transform(drop_year_without_city, rules)
        .withColumn(UNDATED_FLAG, F.isnull("date_publication"))
        .observe(observation, F.count("*").alias("rows"))
    )
    (imputed, bedroom_fences), price_area_fences = run_concurrently(
        deduplicated.sparkSession,
        lambda: _impute(deduplicated, rules),
        lambda: compute_fences(deduplicated, ["prix", "surface"], rules.iqr_factor),
    )
    return CleaningPlan(
        imputed, observation.get["rows"], price_area_fences | bedroom_fences, rules
    )


def clean(export: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the cleaned listings. `export` must have the listing columns and a `row_id` in file order."""
    return plan_cleaning(export, rules).cleaned()


def write_cleaned(
    export: DataFrame, output: TableFolder, rules: Rules = STANDARD_RULES
) -> WriteResult:
    """Clean an export and overwrite the cleaned table with the result."""
    with scratch_scope(output.spark):
        plan = plan_cleaning(export, rules)
        result = output.replace(CLEANED_TABLE, plan.cleaned())
    logger.info(
        "%d listings removed as outliers, %d kept",
        plan.listings - result.count,
        result.count,
    )
    return result


def run_cleaning(
    export: DataFrame, output: TableFolder, rules: Rules = STANDARD_RULES
) -> WriteResult:
    """Run `write_cleaned`, then export the cleaned listings as CSV for consumers without Spark."""
    result = write_cleaned(export, output, rules)
    write_csv(result.rows.drop(*HELPER_COLUMNS), f"{output.root}/{CLEANED_TABLE}.csv")
    return result


def _impute(df: DataFrame, rules: Rules) -> tuple[DataFrame, dict[str, Fences]]:
    """Impute nulls from aggregate statistics and compute outlier fences for the imputed bedroom counts.

    A single scan builds small frequency tables, from which all the statistics are derived.
    """
    date_counts, location_counts, year_counts, room_counts = count_combinations(
        df,
        [
            ["date_publication"],
            ["ville", "quartier"],
            ["ville", "annee_construction"],
            ["type_bien", *ROOM_COLUMNS],
        ],
    )

    def compute_medians_and_fences() -> (
        tuple[DataFrame, MedianCascade, dict[str, Fences]]
    ):
        # Each column is non-null under only one grouping, so types and cities can share one median computation.
        by_type = room_counts.withColumnRenamed("type_bien", "group")
        by_city = year_counts.withColumnRenamed("ville", "group")
        combined = by_type.unionByName(by_city, allowMissingColumns=True)
        medians = materialize(
            compute_group_medians(
                combined, "group", [*ROOM_COLUMNS, "annee_construction"], "count"
            )
        )
        type_medians = medians.selectExpr("group AS type_bien", *ROOM_COLUMNS)
        city_medians = medians.selectExpr("group AS ville", "annee_construction")
        imputed_room_counts = fill_from_groups(room_counts, "type_bien", type_medians)
        return type_medians, *run_concurrently(
            df.sparkSession,
            lambda: MedianCascade.after(city_medians, year_counts, "count"),
            lambda: compute_fences(
                imputed_room_counts, ["nb_chambres"], rules.iqr_factor, "count"
            ),
        )

    latest_date, neighbourhood_modes, (room_medians, year_medians, fences) = (
        run_concurrently(
            df.sparkSession,
            lambda: get_latest_date(date_counts, "date_publication"),
            lambda: materialize(
                compute_group_modes(location_counts, "ville", "quartier", "count")
            ),
            compute_medians_and_fences,
        )
    )
    imputed = (
        fill_nulls(df, "date_publication", latest_date)
        .transform(fill_from_groups, "ville", neighbourhood_modes)
        .transform(fill_from_groups, "type_bien", room_medians)
        .transform(year_medians.fill)
    )
    return imputed, fences
