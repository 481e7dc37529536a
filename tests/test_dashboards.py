"""Test the dashboards on a synthetic warehouse with seven fact rows against hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, create_feed
from zellige.operators.columns import create_literal_df
from zellige.plans import dashboards, schema
from zellige.plans.changes import compute_distribution_drift
from zellige.plans.comparables import MARKET_COLUMNS, find_comparable_listings
from zellige.plans.price_history import weekly_price_changes
from zellige.plans.star import Star

UNKNOWN = (None,) * 5
TABLES = {
    schema.DIM_DATE: [
        (1, "2023-01-10", 2023, 1, 1),
        (1, "2023-01-10", 2023, 1, 1),
        (2, "2023-04-02", 2023, 4, 2),
    ],
    schema.DIM_LOCATION: [
        (1, "Rabat", "Agdal"),
        (2, "Rabat", "Hassan"),
        (3, "Salé", None),
        (4, "Fès", None),
    ],
    schema.DIM_PROPERTY: [
        (1, "Appartement", 50.0, "Petit", *UNKNOWN),
        (2, "Appartement", 100.0, "Moyen", *UNKNOWN),
        (3, "Villa", 200.0, "Grand", *UNKNOWN),
    ],
    schema.DIM_TRANSACTION: [(1, "Vente"), (2, "Location")],
    schema.DIM_PRICE: [(1, "Moyen"), (2, "Luxe")],
    schema.FACT: [
        ("a", 1, 1, 1, 1, 1, 500_000.0, 10_000.0),
        ("b", 1, 2, 2, 1, 1, 1_400_000.0, 14_000.0),
        ("c", 2, 3, 3, 1, 2, 4_100_000.0, 20_500.0),
        ("d", 1, 1, 1, 2, 1, 4_000.0, 80.0),
        ("e", 2, 1, 2, 2, 1, 6_000.0, 60.0),
        ("f", 2, 4, 2, 2, 1, None, None),
        ("g", None, 99, None, 1, 2, 6_000_000.0, None),
    ],
}


@pytest.fixture(scope="module")
def star(spark):
    return Star(lambda table: create_literal_df(spark, TABLES[table], table.schema))


def test_overview(star):
    expected = [
        (False, "Vente", 4, 3_000_000.0, 350 / 3),
        (False, "Location", 3, 5_000.0, 250 / 3),
    ]
    assert_same_rows(
        dashboards.compute_overview(star),
        [*expected, (True, None, 7, 12_010_000 / 6, 100.0)],
    )


def test_listings_by_attribute(star):
    expected_by_city = [
        ("Rabat", 4, 4 / 7),
        ("Salé", 1, 1 / 7),
        ("Fès", 1, 1 / 7),
        (None, 1, 1 / 7),
    ]
    assert_same_rows(dashboards.listings_by_attribute(star, "ville"), expected_by_city)
    expected_by_type = [
        ("Appartement", 5, 5 / 7),
        ("Villa", 1, 1 / 7),
        (None, 1, 1 / 7),
    ]
    assert_same_rows(
        dashboards.listings_by_attribute(star, "type_bien"), expected_by_type
    )


def test_listings_by_region(spark, star):
    regions_df = create_literal_df(
        spark,
        [("Rabat", "Coast"), ("Salé", "Coast"), ("Oujda", "East")],
        schema.REGIONS.schema,
    )
    counts = [
        ("city", "Coast", "Rabat", 4),
        ("city", "Coast", "Salé", 1),
        ("city", None, "Fès", 1),
    ]
    counts += [
        ("city", None, None, 1),
        ("region", "Coast", None, 5),
        ("region", None, None, 2),
    ]
    expected = [(*row, row[-1] / 7) for row in [*counts, ("total", None, None, 7)]]
    assert_same_rows(dashboards.listings_by_region(star, regions_df), expected)


def test_price_distribution(star):
    expected = [
        ("Vente", "Moyen", 2, 0.5),
        ("Vente", "Luxe", 2, 0.5),
        ("Location", "Moyen", 3, 1.0),
    ]
    assert_same_rows(dashboards.price_distribution(star), expected)


def test_price_trend(star):
    sales = [
        ("Vente", 2023, 1, 2, 950_000.0, None),
        ("Vente", 2023, 4, 1, 4_100_000.0, 3_150_000.0),
    ]
    rentals = [
        ("Location", 2023, 1, 1, 4_000.0, None),
        ("Location", 2023, 4, 1, 6_000.0, 2_000.0),
    ]
    assert_same_rows(dashboards.price_trend(star), sales + rentals)


def test_unit_price_is_mean_of_ratios(star):
    expected = [("Rabat", "Vente", 2, 2, 12_000.0), ("Rabat", "Location", 2, 2, 70.0)]
    expected += [
        ("Salé", "Vente", 1, 1, 20_500.0),
        ("Fès", "Location", 1, 0, None),
        (None, "Vente", 1, 0, None),
    ]
    assert_same_rows(
        dashboards.unit_price_by_city(star.listings("ville", "type_transaction")),
        expected,
    )


def test_listing_trend(star):
    periods = [
        ("month", 1, 3),
        ("month", 4, 3),
        ("quarter", 1, 3),
        ("quarter", 2, 3),
        ("year", 1, 6),
    ]
    assert_same_rows(
        dashboards.listing_trend(star),
        [(grain, 2023, *rest) for grain, *rest in periods],
    )


def test_rental_yield(star):
    assert_same_rows(
        dashboards.rental_yields(star),
        [("Rabat", "Appartement", 2, 2, 12_000.0, 70.0, 0.07)],
    )


def test_price_changes(spark):
    prices = [
        ("A", 1, 100.0),
        ("A", 2, 90.0),
        ("A", 3, 90.0),
        ("A", 8, 135.0),
        ("B", 1, 200.0),
        ("B", 7, 140.0),
    ]
    messages = [
        {
            "maj_id": update_id,
            "annonce_id": listing_id,
            "modifie_le": datetime(2024, 1, day),
            "prix": price,
        }
        for update_id, (listing_id, day, price) in enumerate(prices)
    ]
    expected = [(date(2024, 1, 1), "cut", 2, -0.2), (date(2024, 1, 8), "rise", 1, 0.5)]
    assert_same_rows(weekly_price_changes(create_feed(spark, messages)), expected)


def test_comparables_prefer_same_neighbourhood_and_exclude_self_matches(spark, star):
    incoming_schema = (
        "annonce_id string, quartier string, surface double, "
        + ", ".join(f"{name} string" for name in MARKET_COLUMNS)
    )
    listings = [("new", "Agdal", 95.0), ("a", "Agdal", 50.0), ("nowhere", None, 95.0)]
    incoming_df = create_literal_df(
        spark,
        [(*listing, "Rabat", "Appartement", "Vente") for listing in listings],
        incoming_schema,
    )
    comparables_df = find_comparable_listings(incoming_df, star).select(
        "annonce_id", "position", "comparable_id", "suggested_prix"
    )
    pairs = [("new", 1, "a"), ("new", 2, "b"), ("nowhere", 1, "b"), ("nowhere", 2, "a")]
    assert_same_rows(
        comparables_df,
        [("a", 1, "b", 700_000.0), *((*pair, 1_140_000.0) for pair in pairs)],
    )


def test_distribution_drift(star):
    sales_df = star.flat().filter("type_transaction = 'Vente'")
    drift_df = (
        compute_distribution_drift(star, sales_df)
        .filter("column_name = 'type_transaction'")
        .drop("column_name")
    )
    assert_same_rows(
        drift_df,
        [("Vente", 4, 4, 4 / 7, 1.0, 3 / 7), ("Location", 3, 0, 3 / 7, 0.0, 3 / 7)],
    )
    assert_same_rows(
        compute_distribution_drift(star, sales_df.limit(0))
        .select("new_share", "drift")
        .distinct(),
        [(None, None)],
    )
