import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    brute_force_components,
    create_documents,
    replace_random_words,
    create_edge_case_documents,
    generate_text,
)
from zellige.llm.components import connected_components
from zellige.llm.near_duplicates import find_near_duplicate_components
from zellige.llm.parity_sketch import Sets, Similarity
from zellige.operators.columns import create_literal_df


@given(
    st.lists(st.text("abA \n", max_size=40), min_size=1, max_size=25),
    st.integers(1, 3),
    st.integers(60, 100),
)
@settings(deadline=None, database=None)
def test_local_components_match_brute_force(texts, shingle_size, threshold_pct):
    labels = Similarity(shingle_size, threshold_pct).connect(
        pa.array(texts), np.arange(len(texts))
    )
    expected = brute_force_components(
        dict(enumerate(texts)), shingle_size, threshold_pct
    )
    assert labels.tolist() == [label for _, label in expected.values()]


def test_similar_sets_share_key_when_all_shingles_fall_in_one_block():
    sets = Sets(
        np.array([*range(1, 9), *range(1, 10)], np.uint64), np.array([0, 8, 17])
    )
    sketches = Similarity().sketch(sets)
    keys, sketch_indices = sketches.keys()
    assert set(keys[sketches.owner[sketch_indices] == 0]) & set(
        keys[sketches.owner[sketch_indices] == 1]
    )


@pytest.mark.parametrize("tile_load", [200_000, 6_000])
def test_components_match_brute_force(spark, as_on_a_cluster, tile_load):
    rng = random.Random(0)
    template = generate_text("template", 120)
    texts = [replace_random_words(template, rng.randrange(5), rng) for _ in range(150)]
    texts += [
        f"{generate_text('boilerplate', 100)} {generate_text(seed // 2, 15)} {seed}"
        for seed in range(80)
    ]
    # These prefixes fall at, just above and just below the similarity threshold, on both sides of a band boundary.
    for size in (4, 8, 16, 28, 32, 60, 64, 512):
        texts += [
            generate_text(f"prefix {size}", num_words)
            for num_words in (size + 4, size * 5 // 4 + 4, size * 25 // 16 + 6)
        ]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts += [
        "One two",
        "one  TWO",
        "one two three",
        "É",
        "é",
        "",
        " ",
        "x " * 50,
        "x " * 9,
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicate_components(
        create_documents(spark, texts).repartition(5), tile_load=tile_load
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force_components(dict(enumerate(texts)))


def test_handles_edge_case_documents(spark):
    result_df = find_near_duplicate_components(create_edge_case_documents(spark))
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force_components(EDGE_CASE_TEXTS)
    assert find_near_duplicate_components(
        create_edge_case_documents(spark).limit(0)
    ).isEmpty()


def test_chain_and_star_graphs_are_labeled_with_minimum_id(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (7, 7),
        (9000, 9000),
    ]
    component_ids = collect_by_id(
        connected_components(
            create_literal_df(spark, edges, "one bigint, other bigint")
        ),
        "component_id",
    )
    assert component_ids == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(1001, 2000), 5000], 1000
    )
