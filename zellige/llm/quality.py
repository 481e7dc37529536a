"""Quality filtering by two fixed rules and a decision list learned from labelled documents."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zellige.llm.arrays import (
    flatten_to_bytes,
    map_in_slices,
    offsets_to_parent_indices,
    mark_run_starts,
    sum_segments,
)
from zellige.llm.decision_list import DecisionList, learn_decision_list
from zellige.llm.documents import (
    sample_labelled_documents,
    select_texts_by_id,
    sanitize_text,
)
from zellige.llm.words import split_words

# The characters that each of these statistics counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
    "n_stops": ".,;:",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def add_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50
) -> DataFrame:
    """Add or replace COUNT_COLUMNS, RATIO_COLUMNS and `base_failed`, computed over each full `text`.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_repeat_words` counts
    the words in any trigram that occurs more than once in the text. `n_lines` counts non-blank lines, and
    `n_dup_lines` counts those that duplicate an earlier line. `base_failed` is true if the text has fewer
    than `min_words` words, or if more than `max_repeated_percent` of them are repeated.

    Rows are processed independently, with no filtering or deduplication by id. All statistics of a null
    or empty text are 0.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
    def text_counts_udf(texts: pa.Array) -> pa.Array:
        return map_in_slices(_compute_text_counts, texts)

    counts = text_counts_udf(sanitize_text())
    n_words = F.col("n_words")
    return (
        docs.withColumns({name: counts[name] for name in COUNT_COLUMNS})
        .withColumns(
            {
                name: F.col(numer) / F.greatest(denom, F.lit(1))
                for name, (numer, denom) in RATIO_COLUMNS.items()
            }
        )
        .withColumn(
            "base_failed",
            (n_words < min_words)
            | (100 * F.col("n_repeat_words") > max_repeated_percent * n_words),
        )
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, seed: int = 0
) -> DecisionList:
    """Learn rejection rules for `docs` from `labels`, which has `doc_id` and `quality` (0 is bad, 1 is good).

    The rules are fitted on a seeded sample of at most `max_examples` labels. Null labels and documents
    that already fail the base rules are excluded. If no training examples remain, the list is empty.
    """
    sample = sample_labelled_documents(
        select_texts_by_id(docs),
        labels.select("doc_id", "quality").dropna(),
        max_examples,
        seed,
    )
    feature_cols = [*RATIO_COLUMNS, "n_words"]
    examples = (
        add_text_statistics(sample)
        .select("doc_id", "quality", "base_failed", *feature_cols)
        .toArrow()
        .to_pandas()
    )
    examples = examples[~examples["base_failed"]].sort_values(list(examples.columns))
    return learn_decision_list(
        examples[feature_cols], (examples["quality"] == 0).to_numpy(), seed=seed
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `add_text_statistics` columns, `rejected_by` (the first matching learned rule, or null) and `kept`.

    A document is kept if it passes both the base rules and the learned rules.
    """
    evaluated = add_text_statistics(docs).withColumn("rejected_by", rules.first_match())
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    counts = {
        "n_words": words.counts,
        "word_chars": sum_segments(word_lengths[words.ids], words.offsets),
        "n_distinct_words": _count_distinct(
            offsets_to_parent_indices(words.offsets), words.ids, len(texts)
        ),
    }

    starts, offsets = words.windows(3)
    trigram_ids = (
        pa.array(offsets_to_parent_indices(offsets) << 32 | words.window_ids(starts, 3))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    counts["n_repeat_words"] = sum_segments(is_repeated, words.offsets)

    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    text_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    counts["n_lines"] = np.bincount(text_indices, minlength=len(texts))
    counts["n_dup_lines"] = counts["n_lines"] - _count_distinct(
        text_indices, line_ids, len(texts)
    )

    data, offsets = flatten_to_bytes(texts)
    for name, characters in _CHARACTER_CLASSES.items():
        mask = data.tobytes().translate(
            bytes(chr(byte) in characters for byte in range(256))
        )
        counts[name] = np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
        )
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_distinct(
    text_indices: np.ndarray, ids: np.ndarray, texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices << 32 | ids)
    return np.bincount(pairs[mark_run_starts(pairs)] >> 32, minlength=texts)
