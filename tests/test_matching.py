import itertools
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows
from zellige.operators.columns import create_literal_df
from zellige.operators.fuzzy import fuzzy_match_names
from zellige.operators.linkage import cluster_near_duplicates


def edit_distance(source, target):
    previous = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        current = [i]
        for j, b in enumerate(target, start=1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (a != b))
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_fuzzy_matching_matches_brute_force(spark, max_distance):
    rng = random.Random(5)

    def generate_words(count, min_length):
        return {
            "".join(rng.choices("abAé🏠", k=rng.randint(min_length, 9)))
            for _ in range(count)
        }

    canonical_names = generate_words(60, min_length=1)
    spellings = generate_words(500, min_length=0)
    expected = []
    for spelling in spellings:
        distance, name = min(
            (edit_distance(spelling.lower(), name.lower()), name)
            for name in canonical_names
        )
        expected.append(
            (spelling, name, distance)
            if distance <= max_distance
            else (spelling, None, None)
        )
    dfs = [
        create_literal_df(spark, zip(values), "name string")
        for values in (spellings, canonical_names)
    ]
    assert_same_rows(fuzzy_match_names(dfs[0], "name", dfs[1], max_distance), expected)


def compute_clusters(spark, listings):
    df = create_literal_df(
        spark, listings, "id bigint, block string, day date, price double"
    )
    clustered_df = cluster_near_duplicates(
        df, "id", ["block"], F.col("day"), "price", 30, 20
    )
    return clustered_df.select("id", "cluster_id", "cluster_size")


def brute_force_clusters(listings):
    cluster_by_id = {listing[0]: listing[0] for listing in listings}
    valid_listings = [
        listing for listing in listings if None not in listing and listing[3] > 0
    ]
    for (id_a, block_a, day_a, price_a), (
        id_b,
        block_b,
        day_b,
        price_b,
    ) in itertools.combinations(valid_listings, 2):
        is_close = abs((day_a - day_b).days) <= 30 and 20 * abs(
            price_a - price_b
        ) <= max(price_a, price_b)
        if (
            block_a == block_b
            and is_close
            and cluster_by_id[id_a] != cluster_by_id[id_b]
        ):
            low, high = sorted([cluster_by_id[id_a], cluster_by_id[id_b]])
            cluster_by_id = {
                listing_id: low if label == high else label
                for listing_id, label in cluster_by_id.items()
            }
    cluster_sizes = Counter(cluster_by_id.values())
    return [
        (listing_id, label, cluster_sizes[label])
        for listing_id, label in cluster_by_id.items()
    ]


@pytest.mark.parametrize("days", [200, 600, 3000])
def test_clusters_match_brute_force(spark, as_on_a_cluster, days):
    rng = random.Random(days)
    listings = [
        (
            listing_id,
            rng.choice(["a", "a", "a", "b", None]),
            rng.choice(
                [date(1969, 10, 1) + timedelta(rng.randrange(days))] * 30 + [None]
            ),
            rng.choice([float(rng.randrange(40, 200))] * 30 + [0.0, -95.0, None]),
        )
        for listing_id in rng.sample(range(-1000, 1000), 900)
    ]
    assert_same_rows(compute_clusters(spark, listings), brute_force_clusters(listings))


def test_match_thresholds_are_inclusive_at_any_grid_position(spark):
    listings = []
    for step in range(1, 400):
        day = date(2024, 1, 1) + timedelta(step)
        cases = {
            "linked": (30, 20.0 * step),
            "late": (31, 19.0 * step),
            "dear": (0, 20.0 * step + 1e-9),
        }
        for name, (day_offset, price) in cases.items():
            listings.append((len(listings), f"{name} {step}", day, 19.0 * step))
            listings.append(
                (len(listings), f"{name} {step}", day + timedelta(day_offset), price)
            )
    assert [
        size for _, _, size in collect_sorted_rows(compute_clusters(spark, listings))
    ] == [2, 2, 1, 1, 1, 1] * 399


def test_long_transitive_chain_forms_single_cluster(spark):
    ids = random.Random(1).sample(range(5000), 5000)
    listings = [
        (listing_id, "a", date(1900, 1, 1) + timedelta(30 * i), 1.04**i)
        for i, listing_id in enumerate(ids)
    ]
    assert collect_sorted_rows(
        compute_clusters(spark, listings).drop("id").distinct()
    ) == [(0, 5000)]
