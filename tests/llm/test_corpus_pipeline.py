import random

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    create_edge_case_documents,
    generate_text,
    read_sample_column,
)
from zellige.operators.columns import create_literal_df
from zellige.sources.scratch import materialize


def test_each_stage_removes_only_expected_content(spark, larger_sample_dir):
    passage = generate_text("passage", 60)
    texts = {
        10: generate_text(10, 200),
        11: generate_text(11, 200),
        12: f"{generate_text(12, 90)} {passage}",
    }
    texts |= {
        20: texts[10],
        21: replace_random_words(texts[11], 1, random.Random(0)),
        22: f"{generate_text(22, 90)}\n{passage}",
    }
    # Synthetic insults to trigger the toxicity filter.
    texts[23] = (
        "You stupid idiot, you pathetic loser, you worthless moron, you disgusting clown."
    )
    rows = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    synthetic_df = create_literal_df(
        spark, rows, "doc_id bigint, text string, n_chars bigint"
    )
    docs = input_df = synthetic_df.unionByName(
        create_edge_case_documents(spark), allowMissingColumns=True
    )

    remaining_ids = {None, *texts, *EDGE_CASE_TEXTS}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{23}, {10, None, 1, -5}, {21}, set()]
    ):
        docs = materialize(stage(spark, docs, larger_sample_dir))
        remaining_ids -= dropped_ids
        assert docs.dtypes == input_df.dtypes
        assert {
            row["doc_id"] for row in docs.select("doc_id").collect()
        } == remaining_ids
    expected = {
        doc_id: text
        for doc_id, text in (EDGE_CASE_TEXTS | texts).items()
        if doc_id in remaining_ids
    }
    assert collect_by_id(docs, "text") == expected | {22: f"{generate_text(22, 90)}\n"}
    assert docs.filter("n_chars != length(text)").isEmpty()
    packed_df = corpus_pipeline.pack_sequences(spark, docs, larger_sample_dir)
    assert {row["doc_id"] for row in packed_df.collect()} == remaining_ids


def test_each_stage_handles_empty_input(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, create_edge_case_documents(spark).limit(0), sample_dir
        ).isEmpty()


def test_full_pipeline_packs_distinct_documents(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text")
    packed_ids = {
        row["doc_id"] for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    assert (
        len(texts) * 0.6
        < len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        < len(set(texts.values()))
    )
