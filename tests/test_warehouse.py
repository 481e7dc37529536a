"""Check that a full load avoids redundant scans without changing its results. All listings are synthetic."""

import pytest

from tests.support import (
    CLUSTER_LIKE_CONF,
    create_export,
    count_spark_jobs,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)
from zellige.operators import joins
from zellige.operators.columns import create_literal_df
from zellige.operators.joins import hot_keys
from zellige.plans.cleaning import write_cleaned
from zellige.plans.rules import CORRECTED_RULES, STANDARD_RULES
from zellige.plans.schema import (
    ATTRIBUTES,
    CLEANED_TABLE,
    DIM_PRICE,
    DIMENSION_KEYS,
    FACT,
    MEASURES,
    STAR_TABLES,
)
from zellige.plans.star import Star
from zellige.plans.warehouse import build_star, load_warehouse, select_loadable_listings
from zellige.sources.tables import TableFolder


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    """Write cleaned listings skewed towards one property, with null floors and neighbourhoods and a duplicate id."""
    distinct_properties = [
        {"surface": 60.0 + 2 * i, "nb_salles_bain": 2.0} for i in range(20)
    ]
    edge_cases = [{"annonce_id": "A1"}, {"annonce_id": None}, {"ville": None}]
    listings = [
        {"etage": None, "quartier": None, **overrides}
        for overrides in [{}] * 15 + distinct_properties + edge_cases
    ]
    folder = TableFolder(spark, str(tmp_path_factory.mktemp("load")))
    write_cleaned(create_export(spark, listings), folder, CORRECTED_RULES)
    return folder


@pytest.fixture(scope="module")
def load(spark, output):
    with settings(spark, CLUSTER_LIKE_CONF):
        return load_warehouse(output, CORRECTED_RULES)


@pytest.mark.parametrize("rules", [STANDARD_RULES, CORRECTED_RULES])
def test_load_detects_hot_keys_without_rescanning_listings(
    as_on_a_cluster, output, rules, monkeypatch
):
    listings_df = select_loadable_listings(output.read(CLEANED_TABLE))
    calls = []

    def spy_hot_keys(df, keys):
        calls.append((df, keys))
        return hot_keys(df, keys)

    monkeypatch.setattr(joins, "hot_keys", spy_hot_keys)
    build_star(listings_df, rules)
    assert len(calls) == len(DIMENSION_KEYS)
    for df, keys in calls:
        assert df is not listings_df
        assert hot_keys(df, keys) == hot_keys(listings_df, keys) != {}


def test_new_facts_are_not_scanned_before_dimension_joins(spark, as_on_a_cluster, load):
    assert count_spark_jobs(spark, load.star.flat) == 0
    assert "_salt" in get_executed_plan(load.star.flat())
    for key in DIMENSION_KEYS:
        assert hot_keys(load.star.counts[key], [key]) == hot_keys(
            load.star.read(FACT), [key]
        )


def test_facts_preserve_attributes_with_null_and_skewed_keys(output, load):
    listings_df = select_loadable_listings(output.read(CLEANED_TABLE))
    assert collect_sorted_rows(load.star.flat()) == collect_sorted_rows(
        listings_df.select(FACT.key, *ATTRIBUTES, *MEASURES)
    )
    assert [load.star.read(table).columns for table in STAR_TABLES] == [
        table.columns for table in STAR_TABLES
    ]
    assert load.quarantined == 2


def test_empty_input_produces_empty_tables(as_on_a_cluster, output):
    star = build_star(
        select_loadable_listings(output.read(CLEANED_TABLE)).filter("row_id < 0")
    )
    assert all(star.read(table).isEmpty() for table in STAR_TABLES)


def with_price_bands(star, folder, band_ids, foreign_keys):
    """Return a copy of `star` with price bands `band_ids` and one stored fact for each of `foreign_keys`."""
    rows_by_table = {
        DIM_PRICE: [(band_id, "Moyen") for band_id in band_ids],
        FACT: [
            (f"A{i}", 1, 1, 1, 1, key, 5.0, None) for i, key in enumerate(foreign_keys)
        ],
    }
    overrides = {
        table: folder.replace(
            table.name, create_literal_df(folder.spark, rows, table.schema).coalesce(1)
        ).rows
        for table, rows in rows_by_table.items()
    }
    return Star(
        lambda table: overrides[table] if table in overrides else star.read(table)
    )
