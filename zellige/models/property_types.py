"""Predict the property type from a listing's title words and numeric attributes."""

import logging
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.functions.text import extract_distinct_words
from zellige.models.training import log_area_bucket
from zellige.operators.columns import create_literal_df
from zellige.sources.tables import Table, TableFolder

logger = logging.getLogger(__name__)

# Training listing counts per property type and feature hash (`clue`). A null `clue` marks the type's total.
FEATURE_COUNTS = Table(
    "clue_counts",
    {"type_bien": "string", "clue": "bigint", "listings": "bigint"},
    optional=("clue",),
)

_SMOOTHING = 0.05
_SCORES_PER_BATCH = 1 << 17


class PropertyTypeModel:
    """Naive Bayes classifier that trains with a single count aggregation and predicts without a shuffle.

    It trains on a deterministic sample of about `max_examples` labelled listings, or on all if there are fewer.
    Only non-zero counts are stored, so the sample size bounds the model size regardless of the number of types.
    """

    columns = (
        "type_bien",
        "titre",
        "surface",
        "nb_chambres",
        "nb_salles_bain",
        "etage",
    )

    def __init__(self, folder: TableFolder, max_examples: int = 500_000):
        self.folder = folder
        self.max_examples = max_examples

    def fit(self, listings: DataFrame) -> Self:
        labelled = _filter_labelled(listings)
        if num_labelled := labelled.count():
            sample = labelled.filter(
                F.pmod(F.xxhash64("row_id"), F.lit(num_labelled)) < self.max_examples
            )
            feature = F.explode(
                F.array_append(
                    _hash_features(_extract_features()), F.lit(None).cast("bigint")
                )
            ).alias("clue")
            counts = (
                sample.select("type_bien", feature)
                .groupBy("type_bien", "clue")
                .agg(F.count("*").alias("listings"))
            )
        else:
            logger.warning(
                "no listing has a property type to learn from, so every predicted type is blank"
            )
            counts = create_literal_df(
                listings.sparkSession, [("", None, 1)], FEATURE_COUNTS.schema
            )
        self.folder.replace(FEATURE_COUNTS.name, counts)
        return self

    def predict(self, listings: DataFrame) -> DataFrame:
        return listings.withColumn(
            "predicted_type", self._judge(_extract_features(), F.lit(""))["likeliest"]
        )

    def weigh_titles(self, listings: DataFrame) -> DataFrame:
        """Add `title_support`: the lift (posterior / prior) of the listing's stated type, given only its title."""
        prediction = self._judge(
            extract_distinct_words(F.col("titre")), F.col("type_bien")
        )
        return listings.withColumn("title_support", prediction["support"])

    def score(self, predictions: DataFrame) -> DataFrame:
        return _filter_labelled(predictions).selectExpr(
            "count(*) AS listings", "avg(int(predicted_type = type_bien)) AS accuracy"
        )

    def _judge(self, features: Column, label: Column) -> Column:
        """Return the predicted type (`likeliest`) and the lift of `label` (`support`), ignoring unseen features."""
        counts = (
            self.folder.read(FEATURE_COUNTS)
            .toArrow()
            .sort_by([("clue", "ascending"), ("type_bien", "ascending")])
        )
        totals = counts.filter(pc.is_null(counts["clue"]))
        counts = counts.drop_null()
        types = totals["type_bien"].combine_chunks()
        type_counts = totals["listings"].to_numpy()
        known_hashes = counts["clue"].to_numpy()
        feature_counts = counts["listings"].to_numpy()
        type_ids = pc.index_in(counts["type_bien"], value_set=types).to_numpy()
        denom = np.bincount(type_ids, feature_counts, len(types)) + _SMOOTHING * max(
            len(np.unique(known_hashes)), 1
        )
        # Each feature adds a type's zero-count log-likelihood, plus a correction if it was observed with that type.
        weights = (
            np.log(type_counts / type_counts.sum()),
            np.log(_SMOOTHING / denom),
            np.log1p(feature_counts / _SMOOTHING),
        )
        broadcast_model = self.folder.spark.sparkContext.broadcast(
            (types, known_hashes, type_ids, *weights)
        )

        def classify_batch(features: pa.Array, labels: pa.Array) -> pa.StructArray:
            types, known_hashes, type_ids, log_prior, base_log_prob, corrections = (
                broadcast_model.value
            )
            rows = features.value_parent_indices().to_numpy()
            hashes = features.flatten().to_numpy()
            match_starts = np.searchsorted(known_hashes, hashes)
            lengths = np.searchsorted(known_hashes, hashes, "right") - match_starts
            matches = np.repeat(
                match_starts - lengths.cumsum() + lengths, lengths
            ) + np.arange(lengths.sum())
            scores = log_prior + np.outer(
                np.bincount(rows[lengths > 0], minlength=len(features)), base_log_prob
            )
            np.add.at(
                scores.ravel(),
                np.repeat(rows, lengths) * len(types) + type_ids[matches],
                corrections[matches],
            )
            log_lift = (
                scores - np.logaddexp.reduce(scores, axis=1, keepdims=True) - log_prior
            )
            label_ids = pc.index_in(labels, value_set=types).fill_null(-1).to_numpy()
            support = pa.array(
                np.exp(log_lift[np.arange(len(label_ids)), label_ids]),
                mask=label_ids < 0,
            )
            return pa.StructArray.from_arrays(
                [types.take(scores.argmax(axis=1)), support], ["likeliest", "support"]
            )

        batch_size = max(_SCORES_PER_BATCH // len(types), 1)

        @F.arrow_udf("likeliest string, support double")
        def classify(features: pa.Array, labels: pa.Array) -> pa.Array:
            starts = range(0, max(len(features), 1), batch_size)
            return pa.concat_arrays(
                [
                    classify_batch(
                        features.slice(i, batch_size), labels.slice(i, batch_size)
                    )
                    for i in starts
                ]
            )

        return classify(_hash_features(features), label)


def _filter_labelled(listings: DataFrame) -> DataFrame:
    return listings.filter(F.col("type_bien") != "")


def _hash_features(features: Column) -> Column:
    return F.transform(features, lambda feature: F.xxhash64(feature))


def _extract_features() -> Column:
    """Return the title words and bucketed numeric attributes as feature tokens.

    Missing values get their own token because they are informative: land never has a floor.
    """
    numeric_features = {
        "area": log_area_bucket(3),
        "bedrooms": F.rint("nb_chambres"),
        "bathrooms": F.rint("nb_salles_bain"),
        "floor": F.signum("etage"),
    }
    tokens = [
        F.concat_ws("", F.lit(f"{name}="), value.cast("string"))
        for name, value in numeric_features.items()
    ]
    return F.concat(extract_distinct_words(F.col("titre")), F.array(*tokens))
