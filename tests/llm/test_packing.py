import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    get_tokenizer_file,
)
from tests.support import collect_sorted_rows
from zellige.llm.byte_bpe import ByteBpe
from zellige.llm.packing import (
    FirstFit,
    assemble_sequences,
    tokenize_into_chunks,
    pack_chunks,
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_file("byte_bpe_50k.json")


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
@settings(deadline=None, database=None)
def test_first_fit_tournament_tree_matches_linear_scan(lengths):
    bins = FirstFit(len(lengths), 20)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        assert bins.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="piece of 21"):
        FirstFit(3, 20).place(21)


def test_token_ids_match_reference_tokenizer(path):
    # Synthetic texts covering every boundary that pre-tokenization must respect.
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "　",
        "\x85",
        "\x1c",
        "\0",
        "'s",
        "'",
        "a",
        "The",
        "é",
        "À",
    ]
    parts += ["12", "!", "…", "漢字", "😀", "é", "<|endoftext|>", "x" * 200]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(4000)]
    texts += [
        " ".join(
            f"a{chr(codepoint)}'s{chr(codepoint)}1"
            for codepoint in range(start, start + 64)
        )
        for start in range(0, 0x3200, 64)
    ]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    encoder = ByteBpe(path)
    assert encoder.encode(pa.array(texts[:2000])).tolist() == expected[:2000]
    assert encoder.encode(pa.array(texts)).tolist() == expected


def test_packed_sequences_preserve_all_document_tokens(spark, path):
    packed_df = pack_chunks(
        tokenize_into_chunks(create_edge_case_documents(spark), path, capacity=64),
        capacity=64,
        group_size=200,
    )
    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df, capacity=64, pad_id=7).collect():
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert ids[sequence["n_tokens"] :] == [7] * (64 - sequence["n_tokens"])
        for chunk in sequence["pieces"]:
            chunks_by_doc[chunk["doc_id"]][chunk["start"]] = ids[
                chunk["offset"] : chunk["offset"] + chunk["length"]
            ]
    tokens_by_doc = {
        doc_id: [i for start in sorted(chunks) for i in chunks[start]]
        for doc_id, chunks in chunks_by_doc.items()
    }
    tokenizer = Tokenizer.from_file(path)
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_empty_input_produces_no_chunks(spark, path):
    assert pack_chunks(
        tokenize_into_chunks(create_edge_case_documents(spark).limit(0), path)
    ).isEmpty()


def test_packing_is_efficient_and_independent_of_partitioning(spark):
    chunks_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0L AS start", "1 + pmod(xxhash64(id), 1200) AS length"
    )
    packed_df = pack_chunks(chunks_df, group_size=2000)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_chunks(chunks_df.repartition(5), group_size=2000)
    )
    num_tokens, num_sequences = packed_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_tokens / (2048 * num_sequences) > 0.99
