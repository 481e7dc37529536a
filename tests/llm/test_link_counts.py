import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    brute_force_components,
    create_documents,
    replace_random_words,
    brute_force_link_counts,
    create_edge_case_documents,
    generate_text,
)
from zellige.llm.link_counts import count_links
from zellige.llm.parity_sketch import Similarity


@given(
    st.lists(st.text("abA \n", max_size=40), min_size=1, max_size=25),
    st.integers(1, 3),
    st.integers(60, 100),
)
@settings(deadline=None, database=None)
def test_local_link_counts_match_brute_force(texts, shingle_size, threshold_pct):
    similarity = Similarity(shingle_size, threshold_pct)
    weights = np.ones(len(texts), np.int64)
    counts = similarity.count_links(
        pa.array(texts),
        weights,
        lambda text, candidates: np.ones(len(candidates), bool),
    )
    assert dict(enumerate(counts.tolist())) == brute_force_link_counts(
        dict(enumerate(texts)), shingle_size, threshold_pct
    )


def test_link_counts_match_brute_force_across_tiles_and_bands(spark, as_on_a_cluster):
    rng = random.Random(0)
    template = generate_text("template", 134)
    texts = [
        replace_random_words(template, rng.randrange(4), rng) for _ in range(120)
    ] + [template] * 60
    # Prefix lengths straddle a size band boundary, so many pairs share two bands.
    texts += [generate_text("prefix", num_words) for num_words in range(56, 90, 2)]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 80, 8)
    ]
    texts += [
        "One two",
        "one  TWO",
        "one two three",
        "",
        "",
        "only copies",
        "only copies",
    ]
    rng.shuffle(texts)
    result_df = count_links(
        create_documents(spark, texts).repartition(5), tile_load=12_000
    )
    assert collect_by_id(result_df, "n_links") == brute_force_link_counts(
        dict(enumerate(texts))
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force_components(dict(enumerate(texts)))


def test_handles_edge_case_documents(spark):
    assert collect_by_id(
        count_links(create_edge_case_documents(spark)), "n_links"
    ) == brute_force_link_counts(EDGE_CASE_TEXTS)
    assert count_links(create_edge_case_documents(spark).limit(0)).isEmpty()
