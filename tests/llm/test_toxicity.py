import random

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    create_documents,
    create_edge_case_documents,
    generate_text,
)
from zellige.llm.documents import sample_by_id
from zellige.llm.toxicity import (
    SparseFeatures,
    fit_non_negative_pu,
    train_toxicity_model,
)


def generate_toxic_text(seed):
    """Generate text containing synthetic insults that are inflections of the same stem."""
    rng = random.Random(seed)
    return " ".join(
        f"{generate_text(f'{seed} {part}', 20)} Grumbl{rng.choice(['er', 'ing', 'ed'])}!"
        for part in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    toxic_df = create_documents(
        spark, [generate_toxic_text(seed) for seed in range(60)]
    )
    unlabelled_df = create_documents(
        spark,
        [
            generate_text(seed, 63) if seed % 5 else generate_toxic_text(seed)
            for seed in range(100, 700)
        ],
    )
    return train_toxicity_model(toxic_df, unlabelled_df, prior=0.2, max_unlabelled=400)


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    texts = [
        generate_toxic_text(seed) if seed % 2 else generate_text(seed, 63)
        for seed in range(1000, 1100)
    ]
    assert collect_by_id(model.score(create_documents(spark, texts)), "predicted") == {
        doc_id: doc_id % 2 for doc_id in range(100)
    }


def test_scoring_does_not_truncate_long_text(spark, model):
    scores = collect_by_id(
        model.score(
            create_documents(spark, ["la " * 50_000, "la " * 50_000 + "grumbler"])
        ),
        "score",
    )
    assert scores[1] > scores[0]


def test_scores_all_edge_case_rows(spark, model):
    scored_rows = (
        model.score(create_edge_case_documents(spark))
        .select("doc_id", "score", "predicted")
        .collect()
    )
    assert len(scored_rows) == create_edge_case_documents(spark).count()
    assert all(
        0 <= score < 0.5 and predicted == 0 for _, score, predicted in scored_rows
    )
    assert model.score(create_edge_case_documents(spark).limit(0)).isEmpty()


def test_predicts_non_toxic_without_positive_examples(spark):
    model = train_toxicity_model(
        create_edge_case_documents(spark).limit(0),
        create_edge_case_documents(spark),
        prior=0.1,
    )
    assert (
        model.score(create_edge_case_documents(spark)).filter("predicted = 1").isEmpty()
    )


def test_sampling_drops_duplicate_and_null_ids(spark):
    docs_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id % 2) AS doc_id", "string(id) AS text"
    )
    assert collect_by_id(sample_by_id(docs_df, limit=3000, seed=0), "text") == {
        0: "998",
        1: "997",
    }


def test_class_prior_corrects_for_unlabelled_positives():
    # 100 labelled positives, then 1,000 unlabelled rows of which 300 are positive. One feature identifies all positives.
    positive_indices = np.arange(400)
    features = SparseFeatures(positive_indices, np.zeros(400, int), np.ones(400), 1100)
    weights, bias = fit_non_negative_pu(
        features, np.arange(1100) < 100, columns=1, prior=0.3
    )
    assert bias < -2 and weights[0] + bias > 2
