"""Check that each query with an exact result matches its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, settings
from zellige.queries import (
    audits,
    audits_sql,
    checks,
    checks_sql,
    cleaning,
    cleaning_sql,
    dashboards,
    dashboards_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)

SQL_BY_QUERY = {
    cleaning.clean_listings: cleaning_sql.CLEANED_LISTINGS,
    cleaning.dedup_keep_first: cleaning_sql.DEDUPLICATED_LISTINGS,
    cleaning.duplicate_flag: cleaning_sql.DUPLICATE_FLAGS,
    cleaning.distinct_rows: cleaning_sql.DISTINCT_ROWS,
    cleaning.drop_null_rows: cleaning_sql.COMPLETE_ROWS,
    cleaning.sort_with_position: cleaning_sql.POSITIONS_BY_DATE,
    cleaning.fill_missing_dates: cleaning_sql.FILLED_DATES,
    cleaning.forward_backward_fill: cleaning_sql.FORWARD_BACKWARD_FILLED_DATES,
    cleaning.impute_group_mode: cleaning_sql.FILLED_NEIGHBOURHOODS,
    cleaning.impute_from_keywords: cleaning_sql.FILLED_TYPES,
    cleaning.impute_by_threshold: cleaning_sql.FILLED_TRANSACTIONS,
    cleaning.impute_group_median: cleaning_sql.FILLED_ROOMS,
    cleaning.impute_median_cascade: cleaning_sql.FILLED_YEARS,
    cleaning.iqr_filter: cleaning_sql.ROWS_WITHIN_FENCES,
    cleaning.iqr_flag: cleaning_sql.FENCE_FLAGS,
    cleaning.iqr_flag_by_segment: cleaning_sql.SEGMENT_FENCE_FLAGS,
    cleaning.standardize_labels: cleaning_sql.STANDARD_LABELS,
    cleaning.derive_features: cleaning_sql.DERIVED_FEATURES,
    cleaning.coerce_numeric: cleaning_sql.COERCED_NUMBERS,
    profiling.profile_columns: profiling_sql.COLUMN_PROFILE,
    profiling.profile_describe: profiling_sql.NUMERIC_SUMMARY,
    profiling.infer_column_types: profiling_sql.INFERRED_TYPES,
    profiling.unique_values: profiling_sql.DISTINCT_FLOORS,
    profiling.value_counts: profiling_sql.BATHROOM_COUNTS,
    profiling.top_k_frequent: profiling_sql.MOST_FREQUENT_PRICES,
    profiling.head_tail_rows: profiling_sql.FIRST_AND_LAST_ROWS,
    profiling.bottom_k: profiling_sql.SMALLEST_AREAS,
    profiling.iqr_bounds: profiling_sql.IQR_BOUNDS,
    audits.duplicate_conflicts: audits_sql.CONFLICTING_DUPLICATES,
    audits.relisting_clusters: audits_sql.RELISTING_CLUSTERS,
    audits.label_spelling_audit: audits_sql.LABEL_SPELLINGS,
    audits.city_alias_suggestions: audits_sql.CITY_SUGGESTIONS,
    audits.stage_row_counts: audits_sql.STAGE_COUNTS,
    audits.row_reconciliation: audits_sql.ROW_OUTCOMES,
    audits.imputation_audit: audits_sql.IMPUTED_COUNTS,
    audits.outlier_loss_by_segment: audits_sql.OUTLIER_LOSSES,
    audits.property_key_mismatches: audits_sql.MISMATCHED_PROPERTIES,
    audits.export_drift_report: audits_sql.DISTRIBUTION_DRIFT,
    checks.staging_quality_gate: checks_sql.GATE_VIOLATIONS,
    checks.quality_report: checks_sql.LOAD_CHECK_VIOLATIONS,
    checks.enforce_not_null: checks_sql.INCOMPLETE_ROWS,
    checks.enforce_primary_key: checks_sql.PRIMARY_KEY_VIOLATIONS,
    checks.enforce_foreign_keys: checks_sql.FOREIGN_KEY_VIOLATIONS,
    checks.check_derived_values: checks_sql.STALE_VALUES,
    checks.unused_dimension_members: checks_sql.UNUSED_MEMBERS,
    checks.warehouse_repair: checks_sql.REPAIRED_FACTS,
    updates.warehouse_incremental_load: updates_sql.MERGED_FACTS,
    updates.warehouse_version_diff: updates_sql.CHANGED_LISTINGS,
    updates.prepare_updates: updates_sql.PREPARED_MESSAGES,
    updates.lookup_dimension_keys: updates_sql.EXISTING_DIMENSION_KEYS,
    updates.incremental_dimension: updates_sql.EXTENDED_PROPERTIES,
    updates.listing_price_history: updates_sql.PRICE_PERIODS,
    updates.price_change_trend: updates_sql.WEEKLY_PRICE_CHANGES,
    updates.comparable_listings: updates_sql.COMPARABLES,
    dashboards.dashboard_extract: dashboards_sql.FLAT_LISTINGS,
    dashboards.dashboard_cube: dashboards_sql.FILTER_CUBE,
    dashboards.kpi_overview: dashboards_sql.OVERVIEW,
    dashboards.listings_by_city: dashboards_sql.LISTINGS_PER_CITY,
    dashboards.listings_by_region: dashboards_sql.LISTINGS_PER_REGION,
    dashboards.listings_by_property_type: dashboards_sql.LISTINGS_PER_TYPE,
    dashboards.listing_trend: dashboards_sql.LISTINGS_PER_PERIOD,
    dashboards.daily_listing_trend: dashboards_sql.DAILY_LISTINGS,
    dashboards.price_distribution: dashboards_sql.LISTINGS_PER_PRICE_BAND,
    dashboards.price_histogram: dashboards_sql.PRICE_HISTOGRAM,
    dashboards.price_trend: dashboards_sql.MONTHLY_PRICES,
    dashboards.price_per_m2_by_city: dashboards_sql.UNIT_PRICES_PER_CITY,
    dashboards.price_quartiles_by_segment: dashboards_sql.PRICE_BOX_PLOTS,
    dashboards.top_neighbourhoods: dashboards_sql.TOP_NEIGHBOURHOODS,
    dashboards.rental_yield_by_city: dashboards_sql.RENTAL_YIELDS,
    streams.stream_dedup_keep_first: streams_sql.FIRST_MESSAGES,
    streams.stream_city_daily_kpis: streams_sql.CITY_DAILY_KPIS,
    streams.stream_quality_monitor: streams_sql.DAILY_QUALITY,
    streams.stream_impute_and_flag: streams_sql.SCREENED_MESSAGES,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@contextmanager
def comparing_in_the_background(request, spark, data_dir):
    """Run the selected tests' comparisons in a thread pool, since a single small job leaves most cores idle."""

    def compare(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {query: pool.submit(compare, query) for query in selected_queries}
    finally:
        pool.shutdown(cancel_futures=True)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, sample_dir):
        with comparing_in_the_background(request, spark, sample_dir) as futures:
            yield futures

    @parametrize_queries
    def test_matches_sql(self, comparisons, query):
        comparisons[query].result()


class TestEdgeCasesWithClusterConfig:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, awkward_dir):
        with settings(spark, CLUSTER_LIKE_CONF), comparing_in_the_background(
            request, spark, awkward_dir
        ) as futures:
            yield futures

    @parametrize_queries
    def test_matches_sql(self, comparisons, query):
        comparisons[query].result()
