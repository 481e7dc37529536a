import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    replace_random_words,
    create_edge_case_documents,
    generate_text,
    compute_removal_masks,
)
from zellige.llm.repeats import (
    split_duplicate_spans,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from zellige.llm.suffix_array import compute_permuted_lcp, build_suffix_array


def masks_to_spans(removal_masks):
    spans_by_id = {
        doc_id: [match.span() for match in re.finditer(b"\1+", mask)]
        for doc_id, mask in removal_masks.items()
    }
    return {doc_id: spans for doc_id, spans in spans_by_id.items() if spans}


@given(st.lists(st.integers(1, 4), max_size=50), st.integers(1, 5))
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_array_and_lcp_match_brute_force(symbols, copies):
    text = [*symbols * copies, 0]
    suffixes = build_suffix_array(np.array(text, np.uint16))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[left:], text[right:]]))
        for left, right in zip(suffixes, suffixes[1:])
    ]
    assert compute_permuted_lcp(np.array(text), suffixes)[suffixes].tolist() == [
        0,
        *expected_lcp,
    ]


@pytest.mark.parametrize(
    ("min_bytes", "crowded_segments"), [(100, 2048), (100, 3), (20, 10)]
)
def test_duplicate_spans_match_brute_force(
    spark, as_on_a_cluster, min_bytes, crowded_segments
):
    rng = random.Random(0)
    passage = generate_text("passage", 60)
    line = generate_text("line", 10)
    texts = [
        f"{generate_text(seed, 25)} {passage if seed % 2 else line} {generate_text(-seed, seed % 20)}"
        for seed in range(1, 120)
    ]
    texts += [replace_random_words(passage, rng.randrange(4), rng) for _ in range(40)]
    texts += [
        "a" * 99,
        "a" * 100,
        "a" * 5000,
        "ab" * 200,
        f"{line} " * 9,
        passage[:60],
        passage[60:120],
    ]
    texts += ["".join(rng.choices(["a" * 30, "b", "\0"], k=80)) for _ in range(20)]
    rng.shuffle(texts)
    docs_df = create_documents(spark, texts).repartition(6)
    actual = collect_by_id(
        find_duplicate_spans(
            docs_df, min_bytes, shard_bytes=5000, crowded_segments=crowded_segments
        ),
        "spans",
    )
    assert actual == masks_to_spans(
        compute_removal_masks(dict(enumerate(texts)), min_bytes)
    )


def test_text_longer_than_batch_is_fully_searched(spark):
    long_text = random.Random(0).randbytes(1_200_000).hex()
    actual = collect_by_id(
        find_duplicate_spans(
            create_documents(
                spark, [long_text + "-" + long_text[5000:5100], long_text[-150:]]
            )
        ),
        "spans",
    )
    assert actual == {0: [(len(long_text) + 1, len(long_text) + 101)], 1: [(0, 150)]}


def test_split_duplicate_spans_handles_edge_cases(spark):
    expected = {
        doc_id: (len(text.encode()), text.encode())
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    expected[3] = (expected[3][0], b"")
    assert (
        collect_by_id(
            split_duplicate_spans(create_edge_case_documents(spark)), "n_bytes", "kept"
        )
        == expected
    )
    assert split_duplicate_spans(create_edge_case_documents(spark).limit(0)).isEmpty()


def test_text_stays_valid_utf8_when_span_splits_character(spark):
    shared_text = "0123456789" + generate_text(0, 30) + "9876543210"
    # In UTF-8, U+00E9 shares its last byte with U+0129 and its first byte with U+00E8.
    texts = [f"é{shared_text}é", f"<ĩ{shared_text}è>", shared_text, None]
    assert collect_by_id(
        remove_duplicate_spans(create_documents(spark, texts)), "text"
    ) == {0: texts[0], 1: "<>", 3: None}
