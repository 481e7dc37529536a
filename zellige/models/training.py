"""Training data preparation and the shared routine to train, save and evaluate a model."""

import logging
from collections.abc import Sequence
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.functions.dates import parse_iso_date
from zellige.plans.cleaning import deduplicate_by_listing_id
from zellige.plans.rules import standardize_labels
from zellige.sources.scratch import materialize
from zellige.sources.tables import TableFolder

logger = logging.getLogger(__name__)

HOLDOUT_START_DATE = "2026-01-01"
SCORE_TABLE = "held_out_score"


class ListingModel(Protocol):
    """A model persisted in a folder: `fit` saves all the state that `predict` needs."""

    folder: TableFolder
    columns: Sequence[str]

    def fit(self, listings: DataFrame) -> Self:
        """Train on the listings with a valid target."""

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add a non-null prediction column."""

    def score(self, predictions: DataFrame) -> DataFrame:
        """Return one row of evaluation metrics, computed over the rows with a valid target."""


def prepare_model_data(
    export_df: DataFrame,
    columns: Sequence[str],
    holdout_start_date: str = HOLDOUT_START_DATE,
) -> DataFrame:
    """Deduplicate listings, standardise labels and materialize `columns`, flagging the latest as `held_out`.

    A time-based split mirrors production use: the model is evaluated on listings newer than its training data.
    """
    is_holdout = parse_iso_date(F.col("date_publication")) >= F.lit(
        holdout_start_date
    ).cast("date")
    listings = standardize_labels(deduplicate_by_listing_id(export_df))
    return materialize(
        listings.select(
            "row_id", F.coalesce(is_holdout, F.lit(False)).alias("held_out"), *columns
        )
    )


def train_and_predict(model: ListingModel, export_df: DataFrame) -> DataFrame:
    """Fit on the training split, log and save the holdout metrics, and return predictions for all listings."""
    listings = prepare_model_data(export_df, model.columns)
    predictions = model.fit(listings.filter("NOT held_out")).predict(listings)
    metrics = model.folder.replace(
        SCORE_TABLE, model.score(predictions.filter("held_out"))
    ).rows.first()
    logger.info("%s on held-out listings: %s", type(model).__name__, metrics.asDict())
    return predictions


def log_area_bucket(buckets_per_log_unit: int) -> Column:
    """Bucket the area on a natural log scale. Returns null unless the area is positive."""
    return F.floor(F.log("surface") * buckets_per_log_unit)
