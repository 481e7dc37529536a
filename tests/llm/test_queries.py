"""Test the predefined queries on the sample tables against SQL, brute force or held-out labels."""

import hashlib
import html
import re
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    collect_by_id,
    brute_force_components,
    compute_removal_masks,
    read_sample_column,
    get_tokenizer_file,
)
from tests.support import assert_matches_sql
from zellige.llm import queries, queries_sql


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_sample_column(sample_dir, "documents", "text")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_exact_dedup(spark, sample_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir), queries_sql.EXACT_DEDUP_SQL, sample_dir
    )


def test_warc_round_trip(spark, sample_dir, tmp_path):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    duplicated_df = pages_df.union(
        pages_df.selectExpr("page_id + 1000", "url", "if(page_id % 2 = 0, html, NULL)")
    )
    duplicated_df.toArrow().to_pandas().to_parquet(tmp_path / "pages.parquet")
    assert_matches_sql(
        queries.warc_round_trip(spark, str(tmp_path)),
        queries_sql.WARC_ROUND_TRIP_SQL,
        tmp_path,
    )


def test_toxicity_on_held_out_labels(spark, largest_sample_dir):
    predictions = collect_by_id(
        queries.toxicity(spark, largest_sample_dir), "held_out", "predicted"
    )
    assert all(
        held_out == is_held_out(doc_id) for doc_id, (held_out, _) in predictions.items()
    )
    labels = read_sample_column(largest_sample_dir, "labels", "toxic")
    held_out_pairs = [
        (label, predictions[doc_id][1])
        for doc_id, label in labels.items()
        if is_held_out(doc_id)
    ]
    toxic, predicted = np.array(held_out_pairs).T
    assert predicted[toxic == 1].mean() > 0.9
    assert predicted[toxic == 0].mean() < 0.01


def test_quality_rules_on_held_out_labels(spark, larger_sample_dir):
    results = collect_by_id(
        queries.quality_rules(spark, larger_sample_dir), "base_failed", "kept"
    )
    assert (True, True) not in results.values()
    labels = read_sample_column(larger_sample_dir, "labels", "quality").items()
    is_correct = [
        results[doc_id][1] == label
        for doc_id, label in labels
        if is_held_out(doc_id) and not results[doc_id][0]
    ]
    assert np.mean(is_correct) > 0.97


def test_sharding(spark, sample_dir, texts):
    assignments = collect_by_id(
        queries.sharding(spark, sample_dir), "size", "text_crc32", "shard", "slot"
    )
    expected = {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {doc_id: row[:2] for doc_id, row in assignments.items()} == expected
    assert (
        np.ptp(
            np.bincount(
                [row[2] for row in assignments.values()], minlength=queries.NUM_SHARDS
            )
        )
        <= 1
    )


def test_packing(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_file("byte_bpe_50k.json"))
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in texts.items()
    }
    sequence_lengths = {}
    for chunk in (
        queries.packing(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    ):
        doc_token_ids = token_ids[chunk["doc_id"]]
        assert chunk["doc_tokens"] == len(doc_token_ids)
        assert chunk["ids_crc32"] == zlib.crc32(
            doc_token_ids[chunk["start"] : chunk["start"] + chunk["length"]]
        )
        assert chunk["offset"] == sequence_lengths.get(chunk["sequence_id"], 0)
        sequence_lengths[chunk["sequence_id"]] = chunk["offset"] + chunk["length"]
    assert max(sequence_lengths.values()) <= 2048
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids.values()))
        > 0.97 * 2048 * len(sequence_lengths)
    )


def test_sentencepiece_round_trip(spark, larger_sample_dir):
    texts = read_sample_column(larger_sample_dir, "documents", "text")
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_file("piece_bpe_32k.model")
    )
    actual = collect_by_id(
        queries.sentencepiece_round_trip(spark, larger_sample_dir), "ids", "text"
    )
    assert actual == {
        doc_id: (reference_tokenizer.encode(text), text)
        for doc_id, text in texts.items()
    }


def test_html_extraction(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_sample_column(sample_dir, "pages", "html").items()
    }
    assert collect_by_id(queries.html_extraction(spark, sample_dir), "text") == expected


def test_suffix_array_dedup(spark, sample_dir, texts):
    def build_expected_row(text, mask):
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text.encode(), mask) if not is_removed
        )
        return (
            len(mask),
            sum(mask),
            len(re.findall(b"\1+", mask)),
            hashlib.sha256(retained_bytes).hexdigest(),
        )

    actual = collect_by_id(
        queries.suffix_array_dedup(spark, sample_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == {
        doc_id: build_expected_row(texts[doc_id], mask)
        for doc_id, mask in compute_removal_masks(texts).items()
    }


def test_jaccard_join(spark, sample_dir, texts):
    assert collect_by_id(
        queries.jaccard_join(spark, sample_dir), "n_shingles", "component_id"
    ) == brute_force_components(texts)
