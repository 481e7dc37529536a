"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no labelled non-toxic examples.

The unlabelled texts are toxic at a known rate, the class prior. The risk on non-toxic texts can therefore be
estimated as the risk on the unlabelled texts minus the prior-weighted risk on the toxic ones. A flexible model
can overfit by driving that estimate below zero, which the non-negative estimator prevents. See Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zellige.llm.arrays import (
    iter_bounded_batches,
    map_in_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from zellige.llm.documents import sample_by_id, sanitize_text
from zellige.llm.words import TokenizedTexts, split_words

MAX_TOXIC_EXAMPLES = 20_000

_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_MULTIBYTE_PUNCTUATION = "«»“”„‘’…–—¿¡"
# Each word also counts towards its stems (prefixes of these lengths), so inflected forms share features.
_STEM_LENGTHS = (4, 5, 7)
# Added to each text's word count so that a single word cannot dominate the score of a short text.
_SMOOTHING_WORDS = 100
# Term frequencies are per this many words, so one occurrence in a text of typical length is about 1.
_UNIT_WORDS = 300


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse matrix in coordinate (COO) format, with one row per text and one column per term."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.rows)

    def transposed_times(self, row_weights: np.ndarray, columns: int) -> np.ndarray:
        return np.bincount(self.column, self.value * row_weights[self.row], columns)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on the frequencies of `terms`, which are words or stems ending in `*`."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the columns `score` (0 to 1) and `predicted` (1 if the score is at least 0.5).

        Scoring uses only the full `text`, so rows with null or duplicate ids are scored too.
        Null or empty texts are scored from the bias alone.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _extract_features(texts, self.terms).times(np.array(self.weights))
                    + self.bias
                )
            )

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return map_in_slices(score_texts, texts)

        return docs.withColumn("score", score(sanitize_text())).withColumn(
            "predicted", F.expr("int(score >= 0.5)")
        )


def train_toxicity_model(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_toxic: int = MAX_TOXIC_EXAMPLES,
    max_unlabelled: int = 60_000,
    max_terms: int = 4096,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on toxic and unlabelled documents, where `prior` is the toxic fraction of `unlabelled_df`.

    The inputs are sampled by `doc_id` to about `max_toxic` and `max_unlabelled` rows. Spark selects the
    `max_terms` terms most enriched in the toxic sample, and only their frequencies are collected to the
    driver. Rows with a null id are ignored, and rows are deduplicated by id, keeping the greatest text.
    If there is no usable training data, the model classifies every text as non-toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must lie between 0 and 1")
    samples = [
        sample_by_id(docs, limit, seed).select(
            F.lit(is_toxic).alias("toxic"), "doc_id", sanitize_text().alias("text")
        )
        for docs, limit, is_toxic in (
            (toxic_df, max_toxic, True),
            (unlabelled_df, max_unlabelled, False),
        )
    ]
    sample_sizes = [sample.count() for sample in samples]
    examples = DataFrame.union(*samples)
    terms = (
        _select_enriched_terms(examples, *sample_sizes, max_terms)
        if prior and all(sample_sizes)
        else ()
    )
    if not terms:
        return ToxicityModel((), (), -10.0)
    weights, bias = fit_non_negative_pu(
        *_collect_features(examples, terms), len(terms), prior
    )
    return ToxicityModel(terms, tuple(weights.tolist()), bias)


def fit_non_negative_pu(
    features: SparseFeatures,
    is_positive: np.ndarray,
    columns: int,
    prior: float,
    steps: int = 400,
    decay: float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias with full-batch Adam, minimising the non-negative PU risk under logistic loss.

    Rows where `is_positive` is false are unlabelled. `decay` is the L2 penalty, in units of one positive example.
    """
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = ~is_positive / (~is_positive).sum() - pos_weights
    l2_penalty = np.append(np.full(columns, decay * prior / is_positive.sum()), 0)
    params = np.append(np.zeros(columns), np.log(prior / (1.001 - prior)))
    first_moment, second_moment = np.zeros((2, columns + 1))
    for step in range(1, steps + 1):
        logits = features.times(params[:-1]) + params[-1]
        scores = _sigmoid(logits)
        if neg_weights @ np.logaddexp(0, logits) >= 0:
            logit_grads = pos_weights * (scores - 1) + neg_weights * scores
        else:
            logit_grads = -neg_weights * scores
        gradient = (
            np.append(
                features.transposed_times(logit_grads, columns), logit_grads.sum()
            )
            + l2_penalty * params
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = (
            0.2 * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        params -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-12)
    return params[:-1], float(params[-1])


def _select_enriched_terms(
    examples: DataFrame, num_toxic: int, num_unlabelled: int, limit: int
) -> tuple[str, ...]:
    """Return the most significant terms that are at least twice as common in toxic texts as in unlabelled ones."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            words = _words(batch["text"])
            is_toxic = np.array(batch["toxic"])
            text_indices, word_ids = _distinct_pairs(
                offsets_to_parent_indices(words.offsets), words.ids
            )
            for word_forms in _iter_words_and_stems(words):
                encoded = word_forms.dictionary_encode(null_encoding="encode")
                rows, term_ids = _distinct_pairs(
                    text_indices, encoded.indices.to_numpy()[word_ids]
                )
                total = np.bincount(term_ids, minlength=len(encoded.dictionary))
                toxic = np.bincount(term_ids[is_toxic[rows]], minlength=len(total))
                yield pa.record_batch(
                    {"term": encoded.dictionary, "toxic": toxic, "total": total}
                ).drop_null()

    base_rate = num_toxic / (num_toxic + num_unlabelled)
    toxic, total = F.col("toxic"), F.col("total")
    unlabelled = F.greatest(total - toxic, F.lit(1e-9))
    llr_score = toxic * F.ln(toxic / total / base_rate) + unlabelled * F.ln(
        unlabelled / total / (1 - base_rate)
    )
    ranked_terms = (
        examples.mapInArrow(
            count_doc_frequencies, "term string, toxic bigint, total bigint"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .filter(
            (toxic >= 3)
            & (toxic / num_toxic >= 2 * unlabelled / num_unlabelled)
            & (llr_score >= 3)
        )
        .orderBy(llr_score.desc(), "term")
    )
    return tuple(row["term"] for row in ranked_terms.take(limit))


def _collect_features(
    examples: DataFrame, terms: tuple[str, ...]
) -> tuple[SparseFeatures, np.ndarray]:
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            features = _extract_features(batch["text"], terms)
            offsets = lengths_to_offsets(
                np.bincount(features.row, minlength=features.rows)
            ).astype(np.int32)
            column = pa.ListArray.from_arrays(offsets, features.column.astype(np.int32))
            value = pa.ListArray.from_arrays(offsets, features.value.astype(np.float32))
            yield batch.drop_columns("text").append_column(
                "column", column
            ).append_column("value", value)

    schema = "toxic boolean, doc_id bigint, column array<int>, value array<float>"
    table = (
        examples.withColumn("doc_id", F.col("doc_id").cast("bigint"))
        .mapInArrow(featurize_batches, schema)
        .toArrow()
    )
    # Sort so that floating-point sums, and therefore the model, do not depend on partitioning.
    table = table.sort_by([("toxic", "ascending"), ("doc_id", "ascending")])
    column, value = (table[name].combine_chunks() for name in ("column", "value"))
    coo_arrays = (
        column.value_parent_indices(),
        column.flatten().cast(pa.int64()),
        value.flatten(),
    )
    return SparseFeatures(
        *(array.to_numpy() for array in coo_arrays), len(table)
    ), np.array(table["toxic"])


def _extract_features(texts: pa.Array, terms: tuple[str, ...]) -> SparseFeatures:
    words = _words(texts)
    known_terms = pa.array(terms, pa.string())
    text_indices = offsets_to_parent_indices(words.offsets)
    packed_keys = []
    for word_forms in _iter_words_and_stems(words):
        term_ids = (
            pc.index_in(word_forms, value_set=known_terms)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        packed_keys.append(text_indices[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    row, column = np.divmod(unique_keys, 2**32)
    term_frequencies = counts * _UNIT_WORDS / (words.counts[row] + _SMOOTHING_WORDS)
    return SparseFeatures(row, column, np.log1p(term_frequencies), len(texts))


def _words(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts, _PUNCTUATION_AS_SPACE)
    return TokenizedTexts(
        pc.utf8_trim(pc.utf8_lower(words.vocabulary), _MULTIBYTE_PUNCTUATION),
        words.ids,
        words.offsets,
    )


def _iter_words_and_stems(words: TokenizedTexts) -> Iterator[pa.StringArray]:
    """Yield the vocabulary, then its stems for each stem length, with null for words that are too short."""
    yield words.vocabulary
    word_lengths = pc.utf8_length(words.vocabulary)
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(word_lengths, length), stems, None)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pc.unique(first << 32 | second).to_numpy(), 2**32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
