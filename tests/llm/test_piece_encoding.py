import random
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    create_edge_case_documents,
    generate_text,
    get_tokenizer_file,
)
from zellige.llm.piece_encoding import decode_documents, encode_documents
from zellige.llm.piece_lattice import max_plus
from zellige.operators.columns import create_literal_df


@pytest.fixture(scope="module")
def bpe_path():
    return get_tokenizer_file("piece_bpe_32k.model")


@pytest.fixture
def unigram_path(tmp_path):
    """Write a synthetic unigram model as hand-encoded protobuf and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(0)
    vocab = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "ab",
        "ba",
        "abc",
        "bca",
        "▁abab",
        "cabca",
        "aab",
    ]
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [encode_piece(text, -rng.uniform(2, 6), 1) for text in vocab]
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    keep_spaces = encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    (tmp_path / "unigram.model").write_bytes(
        b"".join([*pieces, byte_fallback, keep_spaces])
    )
    return str(tmp_path / "unigram.model")


def test_max_plus_products_are_associative():
    a, b, c = (
        np.random.default_rng(size).integers(-9, 0, (size, size + 1))
        for size in (2, 3, 4)
    )
    assert (max_plus(max_plus(a, b), c) == max_plus(a, max_plus(b, c))).all()


@pytest.mark.parametrize("chunk_chars", [32, 32_768])
def test_bpe_ids_match_sentencepiece_regardless_of_chunk_boundaries(
    spark, bpe_path, chunk_chars
):
    rng = random.Random(0)
    parts = [" ", "  ", " " * 19, "\n", "\0", "the", "international", "ization"]
    parts += ["é", "漢字", "😀", "𓀀", "<s>", "1", "=="]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(120)]
    texts += [
        "a" * 301,
        " " * 200,
        "-" * 257,
        generate_text(0, 80).replace(" ", ""),
        "x" * 31,
        "x" * 32,
        "x" * 63,
    ]
    encoded_df = encode_documents(
        create_documents(spark, texts), bpe_path, chunk_chars, block_chunks=3
    )
    expected = zip(SentencePieceProcessor(model_file=bpe_path).encode(texts), texts)
    assert collect_by_id(decode_documents(encoded_df, bpe_path), "ids", "text") == dict(
        enumerate(expected)
    )


def test_encodes_long_words_spanning_multiple_chunks(spark, bpe_path):
    texts = [
        " " * 9001,
        "=" * 9001,
        generate_text(0, 2000).replace(" ", ""),
        "漢字、かな。" * 1500,
    ]
    encoded_df = encode_documents(
        create_documents(spark, texts), bpe_path, chunk_chars=3000
    )
    assert collect_by_id(encoded_df, "ids") == dict(
        enumerate(SentencePieceProcessor(model_file=bpe_path).encode(texts))
    )


def test_unigram_segmentation_is_optimal(spark, unigram_path):
    rng = random.Random(0)
    processor = SentencePieceProcessor(model_file=unigram_path)
    texts = [
        "".join(rng.choices("abc ü", [20, 20, 10, 1, 1], k=rng.randrange(400)))
        for _ in range(40)
    ]
    encoded_df = encode_documents(
        create_documents(spark, texts), unigram_path, chunk_chars=11, block_chunks=4
    )
    for doc_id, (ids, text) in collect_by_id(
        decode_documents(encoded_df, unigram_path), "ids", "text"
    ).items():
        assert text == texts[doc_id]
        assert sum(map(processor.get_score, ids)) == pytest.approx(
            sum(map(processor.get_score, processor.encode(text)))
        )


def test_edge_case_documents_round_trip(spark, bpe_path):
    assert (
        collect_by_id(
            decode_documents(
                encode_documents(create_edge_case_documents(spark), bpe_path), bpe_path
            ),
            "text",
        )
        == EDGE_CASE_TEXTS
    )
    assert encode_documents(
        create_edge_case_documents(spark).limit(0), bpe_path
    ).isEmpty()


def test_decodes_edge_case_token_ids(spark, bpe_path):
    processor = SentencePieceProcessor(model_file=bpe_path)
    rows = [
        None,
        [],
        [1, *processor.encode("Hello you"), 2],
        [processor.piece_to_id("<0xFF>")],
        [None],
    ]
    decoded_df = decode_documents(
        create_literal_df(spark, enumerate(rows), "doc_id bigint, ids array<int>"),
        bpe_path,
    )
    assert collect_by_id(decoded_df, "text") == {
        0: "",
        1: "",
        2: "Hello you",
        3: "�",
        4: "",
    }
