import random
from collections import Counter

import numpy as np
import pandas as pd

from tests.llm.support import (
    WORD_PATTERN,
    collect_by_id,
    create_documents,
    create_edge_case_documents,
    generate_text,
)
from zellige.llm.decision_list import DecisionList, Threshold, learn_decision_list
from zellige.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    add_text_statistics,
)
from zellige.operators.columns import create_literal_df

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "a ",
        "b ",
        "A ",
        "é😀",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x0c",
        "\t",
        "\xa0",
        "\x1c",
        "#<",
        " ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(300)]
    texts += [
        generate_text(0, 49),
        generate_text(0, 50),
        generate_text(0, 30) + " x" * 30,
        generate_text(0, 30) + " x" * 31,
    ]
    expected = {
        doc_id: compute_base_statistics(text) for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_id(
            add_text_statistics(create_documents(spark, texts)), *BASE_COLUMNS
        )
        == expected
    )


def test_sequential_covering_learns_threshold_and_conjunction_from_noisy_labels():
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.random((4000, 4)), columns=list("abcd"))
    is_bad = ((examples.a > 0.8) | ((examples.b < 0.3) & (examples.c > 0.6))).to_numpy()
    rules = learn_decision_list(examples, is_bad ^ (rng.random(4000) < 0.02)).rules
    actual = [
        {
            (condition.statistic, condition.above, round(condition.value, 1))
            for condition in rule
        }
        for rule in rules[:2]
    ]
    assert actual == [{("a", True, 0.8)}, {("b", False, 0.3), ("c", True, 0.6)}]
    assert len(rules) <= 4


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Threshold("id", True, 1.5),),
            (Threshold("id", True, 0.5), Threshold("id", False, 9.0)),
        )
    )
    matched_rules = collect_by_id(
        spark.range(3).withColumn("rule", rules.first_match()), "rule"
    )
    assert matched_rules == {0: None, 1: "id > 0.5 AND id <= 9.0", 2: "id > 1.5"}


def test_learned_rules_reject_unlabeled_low_quality_documents_missed_by_base_rules(
    spark,
):
    # Deliberately corrupt half of the texts by uppercasing them or inserting symbols.
    transforms = [
        lambda text: text,
        lambda text: text,
        str.upper,
        lambda text: text.replace(" ", "## "),
    ]
    docs = create_documents(
        spark,
        [
            transforms[seed % 4](generate_text(seed, 60 + seed % 50))
            for seed in range(200)
        ],
    )
    labels = [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(120)] + [
        (None, 0),
        (150, None),
    ]
    rules = learn_quality_rules(
        docs,
        create_literal_df(spark, labels, "doc_id bigint, quality int"),
        max_examples=100,
    )
    assert collect_by_id(apply_quality_rules(docs, rules), "kept") == {
        doc_id: doc_id % 4 < 2 for doc_id in range(200)
    }


def test_handles_edge_case_documents_without_labels(spark):
    docs = create_edge_case_documents(spark)
    rules = learn_quality_rules(
        docs, create_literal_df(spark, [], "doc_id bigint, quality int")
    )
    rows = (
        apply_quality_rules(docs, rules)
        .select("doc_id", "kept", *BASE_COLUMNS)
        .collect()
    )
    assert len(rows) == docs.count()
    assert [row["doc_id"] for row in rows if row["kept"]] == [2**62]
    assert [row[2:] for row in rows if row["doc_id"] in (1, 2)] == [
        (0, 0, 0, 0, 0, True)
    ] * 2
    assert apply_quality_rules(docs.limit(0), rules).isEmpty()
