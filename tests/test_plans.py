"""Test the physical plan properties that queries need to scale to large inputs."""

import pytest

from tests.support import get_executed_plan
from zellige.queries import audits, checks, cleaning, dashboards, profiling, updates


@pytest.mark.parametrize(
    "query",
    [
        cleaning.standardize_labels,
        cleaning.derive_features,
        cleaning.impute_from_keywords,
        cleaning.fill_missing_dates,
        cleaning.iqr_flag,
    ],
)
def test_row_wise_transforms_avoid_shuffles_and_python_udfs(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.startswith("*(1) Project")
    assert "Exchange" not in plan and "Python" not in plan


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(cleaning.dedup_keep_first(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "row_number(), 1, Partial" in plan.split("Exchange")[1]


def test_outlier_filters_are_pushed_down_to_scan(spark, sample_dir):
    pushed_filters = get_executed_plan(cleaning.iqr_filter(spark, sample_dir)).split(
        "PushedFilters"
    )[1]
    assert "GreaterThanOrEqual(prix" in pushed_filters


def test_report_prunes_unused_tables_and_columns(spark, sample_dir):
    plan = get_executed_plan(dashboards.listings_by_city(spark, sample_dir))
    assert "struct<localisation_id:bigint>" in plan
    assert "bien_id" not in plan and "quartier" not in plan


@pytest.mark.parametrize(
    "query", [profiling.top_k_frequent, profiling.bottom_k, profiling.head_tail_rows]
)
def test_top_k_queries_avoid_global_sort(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        audits.city_alias_suggestions,
        checks.enforce_foreign_keys,
        dashboards.daily_listing_trend,
        dashboards.listings_by_region,
        updates.lookup_dimension_keys,
    ],
)
def test_all_joins_are_equi_joins(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert "Cartesian" not in plan and "NestedLoop" not in plan
