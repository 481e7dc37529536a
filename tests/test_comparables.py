"""Test nearest-neighbour search and the comparable listings built on it. All listings are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    get_executed_plan,
    collect_sorted_rows,
    collect_shuffle_metrics,
)
from zellige.operators.columns import create_literal_df
from zellige.operators.neighbours import find_nearest_neighbours
from zellige.plans import schema
from zellige.plans.comparables import find_comparable_listings
from zellige.plans.star import Star

INCOMING_SCHEMA = "annonce_id string, ville string, quartier string, surface double, type_bien string, type_transaction string"
DIMENSION_ROWS = {
    schema.DIM_LOCATION: [
        (1, "Rabat", "Agdal"),
        (2, "Rabat", None),
        (3, "Rabat", ""),
        (4, "Rabat", "Hassan"),
        (5, "Fès", "Agdal"),
        (6, None, "Agdal"),
    ],
    schema.DIM_PROPERTY: [
        (area, "Villa", float(area), *[None] * 6) for area in (0, 50, 60, 70, 80)
    ],
    schema.DIM_TRANSACTION: [(1, "Vente")],
}
# Each fact is (listing ID, location key, area).
FACTS = [
    ("twice", 1, 80),
    ("twice", 1, 80),
    ("unplaced", 2, 70),
    ("blank", 3, 60),
    ("hassan", 4, 50),
    ("fassi", 5, 50),
    ("cityless", 6, 50),
    ("orphan", 9, 50),
    ("keyless", None, None),
    ("no area", 1, 0),
]


def find_comparables(spark, listings, facts):
    tables = {
        **DIMENSION_ROWS,
        schema.FACT: [
            (listing_id, 1, location_key, area, 1, 1, 1.0, 100.0)
            for listing_id, location_key, area in facts
        ],
    }
    incoming_df = create_literal_df(
        spark, [(*listing, "Villa", "Vente") for listing in listings], INCOMING_SCHEMA
    )
    return find_comparable_listings(
        incoming_df,
        Star(lambda table: create_literal_df(spark, tables[table], table.schema)),
    )


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_neighbours_match_brute_force_across_blocks_and_groups(
    spark, as_on_a_cluster, count
):
    rng = random.Random(count)
    values = [
        ("large", float(value))
        for value in range(0, 3900, 3)
        for _ in range(rng.choice([1, 1, 1, 5]))
    ]
    values += [("small", 7.0), (None, 7.0)]
    candidates = [
        (*value, row_id)
        for value, row_id in zip(values, rng.sample(range(len(values)), len(values)))
    ]
    probes = [("large", value / 2) for value in range(-5, 7810)] + [
        ("small", 1.0),
        ("small", 9.0),
    ]
    unmatched_probes = [("absent", 7.0), (None, 7.0)]

    neighbours_df = find_nearest_neighbours(
        create_literal_df(
            spark, probes * 2 + unmatched_probes, "shop string, amount double"
        ),
        create_literal_df(spark, candidates, "shop string, amount double, id bigint"),
        "shop",
        "amount",
        "id",
        count,
    )

    def find_nearest_ids(shop, amount):
        nearby = [
            (abs(value - amount), row_id)
            for row_shop, value, row_id in candidates
            if row_shop == shop and abs(value - amount) < 20
        ]
        return [row_id for _, row_id in sorted(nearby)[:count]]

    expected = sorted((*probe, find_nearest_ids(*probe)) for probe in probes)
    assert (
        sorted(
            collect_sorted_rows(neighbours_df.select("shop", "amount", "nearest.id"))
        )
        == expected
    )


def test_shuffle_does_not_replicate_rows_per_neighbour(spark, as_on_a_cluster):
    df = spark.range(4000).select(
        "id", F.lit(1).alias("shop"), F.col("id").cast("double").alias("amount")
    )
    neighbours_df = find_nearest_neighbours(df, df, "shop", "amount", "id", 6)
    assert (
        max(row_count for _, row_count in collect_shuffle_metrics(neighbours_df))
        < 1.05 * 8000
    )
    assert "ObjectHashAggregate" not in get_executed_plan(neighbours_df)


def test_candidates_are_shuffled_as_one_row_per_pool_without_pool_keys(
    spark, as_on_a_cluster
):
    shuffles = collect_shuffle_metrics(
        find_comparables(spark, [("new", "Rabat", "Agdal", 50.0)], FACTS)
    )
    _, listing_shuffle_rows = shuffles[0]
    assert listing_shuffle_rows == 2
    assert not any(
        "nearest" in columns and columns & {"pool", "ville", "quartier"}
        for columns, _ in shuffles
    )


def test_comparables_with_null_blank_and_duplicate_values(spark):
    listings = [
        ("agdal", "Rabat", "Agdal", 50.0),
        ("empty", "Rabat", "", 50.0),
        ("null", "Rabat", None, 50.0),
        ("twice", "Rabat", "Souissi", 80.0),
        ("no city", None, "Agdal", 50.0),
        ("new city", "Oujda", "Agdal", 50.0),
        ("unmeasured", "Rabat", "Agdal", None),
        (None, "Rabat", "Agdal", 50.0),
    ]
    expected = {
        "agdal": ["twice", "twice", "hassan", "blank", "unplaced"],
        "empty": ["blank", "hassan", "unplaced", "twice", "twice"],
        "null": ["hassan", "blank", "unplaced", "twice", "twice"],
        "twice": ["unplaced", "blank", "hassan"],
    }
    comparables_df = find_comparables(spark, listings, FACTS).select(
        "annonce_id", "position", "comparable_id"
    )
    assert collect_sorted_rows(comparables_df) == [
        (listing_id, *ranked)
        for listing_id, comparable_ids in expected.items()
        for ranked in enumerate(comparable_ids, 1)
    ]


@pytest.mark.parametrize(
    "listings, facts", [([], FACTS), ([("new", "Rabat", "Agdal", 50.0)], [])]
)
def test_no_comparables_when_listings_or_facts_are_empty(spark, listings, facts):
    assert find_comparables(spark, listings, facts).collect() == []
