"""Anomaly scoring for listings whose values are plausible individually but not in combination.

Each score component is a surprisal: roughly the negative log probability that a legitimate listing is at
least this extreme. Components can therefore be summed and compared, and 7 is about one in a thousand.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.functions.logic import first_matching_label
from zellige.functions.numbers import clamp, parse_number
from zellige.functions.text import strip_whitespace
from zellige.models.bedrooms import BedroomModel
from zellige.models.prices import PriceModel
from zellige.models.property_types import PropertyTypeModel
from zellige.operators.impute import drop_incomplete, compute_global_median
from zellige.operators.joins import lookup_join
from zellige.operators.outliers import compute_fences, within_all_fences
from zellige.plans.rules import (
    OUTLIER_COLUMNS,
    fill_transaction_from_price,
    fill_type_from_title,
)
from zellige.session import run_concurrently
from zellige.sources.scratch import materialize
from zellige.sources.tables import TableFolder

SUSPICION_THRESHOLD = 10.0

# Residuals that correspond to one unit of surprisal, for bedroom count and log area.
_BEDROOM_RESIDUAL_SCALE = 0.6
_LOG_AREA_RESIDUAL_SCALE = 0.05
# The log price residual scale is estimated from the data. This floor keeps it non-zero when prices do not vary.
_MIN_LOG_PRICE_RESIDUAL_SCALE = 0.05
# Cap each component so that one extreme value cannot outrank a listing that is anomalous on every component.
_MAX_SURPRISE = 20.0
_TITLE_AREA_PATTERN = r"(?iU)(?<![0-9.,])([0-9]++(?:[.,][0-9]++)?)\s*+m[²2]"


def compute_suspicion_scores(
    listings: DataFrame, model_folder: TableFolder, training_df: DataFrame | None = None
) -> DataFrame:
    """Score each listing with models fitted on `training_df` (default: `listings`) and saved in `model_folder`.

    Returns the ids, the five `<component>_surprise` columns, their sum `score`, the largest as `main_reason`,
    `within_fences`, and `suspicious`, which flags high-scoring listings that pass the outlier filter.
    """
    residuals = materialize(
        _compute_residuals(
            listings, listings if training_df is None else training_df, model_folder
        )
    )
    price_residual_scale = max(
        compute_global_median(residuals, "price_gap") or 0,
        _MIN_LOG_PRICE_RESIDUAL_SCALE,
    )
    components = {
        "price": F.col("price_gap") * math.log(2) / price_residual_scale,
        "area": F.col("area_gap") / _LOG_AREA_RESIDUAL_SCALE,
        "rooms": F.col("bedroom_gap") / _BEDROOM_RESIDUAL_SCALE,
        "place": F.col("rarity"),
        "type": -F.log(F.col("title_support") + math.exp(-_MAX_SURPRISE)),
    }
    scores = {name: F.col(f"{name}_surprise") for name in components}
    max_score = F.greatest(*scores.values())
    main_reason = first_matching_label(
        {name: score == max_score for name, score in scores.items()}
    )
    return (
        residuals.select(
            "row_id",
            "annonce_id",
            *(
                clamp(score, 0.0, _MAX_SURPRISE).alias(f"{name}_surprise")
                for name, score in components.items()
            ),
            "within_fences",
        )
        .withColumns(
            {
                "score": sum(scores.values()),
                "main_reason": F.when(max_score > 0, main_reason),
            }
        )
        .withColumn(
            "suspicious",
            F.col("within_fences") & (F.col("score") >= SUSPICION_THRESHOLD),
        )
    )


def _compute_residuals(
    listings: DataFrame, training_df: DataFrame, model_folder: TableFolder
) -> DataFrame:
    """Compute each value's residual against what the other columns predict. Unknown residuals are null and score 0."""
    imputed_df = _impute_labels(training_df)
    price_model, bedroom_model, type_model, (sizes, typical_sizes), fences = (
        run_concurrently(
            listings.sparkSession,
            lambda: PriceModel(model_folder.subfolder("prices")).fit(imputed_df),
            lambda: BedroomModel(model_folder.subfolder("bedrooms")).fit(imputed_df),
            lambda: PropertyTypeModel(model_folder.subfolder("property_types")).fit(
                training_df
            ),
            lambda: _compute_neighbourhood_sizes(training_df),
            lambda: compute_fences(training_df, OUTLIER_COLUMNS),
        )
    )
    predictions = bedroom_model.predict(
        price_model.predict(_impute_labels(type_model.weigh_titles(listings)))
    )
    area_in_title = parse_number(
        F.translate(F.regexp_extract("titre", _TITLE_AREA_PATTERN, 1), ",", ".")
    )
    bedroom_residual = F.when(
        F.col("type_bien") != "",
        F.abs(F.col("nb_chambres") - F.col("predicted_chambres")),
    )
    join_options = {"keys_from": _impute_labels(listings), "spread_by": ["row_id"]}
    joined_df = lookup_join(
        lookup_join(predictions, sizes, ["ville", "place"], **join_options),
        typical_sizes,
        ["ville"],
        **join_options,
    )
    # A city and neighbourhood pair absent from the training data defaults to a size of one listing.
    rarity = F.when(
        F.col("place").isNotNull(),
        F.ln(F.col("usual_size") / F.coalesce("place_size", F.lit(1))),
    )
    return joined_df.select(
        "row_id",
        "annonce_id",
        _log_residual(F.col("prix"), F.col("predicted_prix")).alias("price_gap"),
        _log_residual(F.col("surface"), area_in_title).alias("area_gap"),
        bedroom_residual.alias("bedroom_gap"),
        rarity.alias("rarity"),
        "title_support",
        within_all_fences(fences).alias("within_fences"),
    )


def _impute_labels(listings: DataFrame) -> DataFrame:
    """Impute labels with the cleaning rules, so that an unlabelled rental is not scored as a sale."""
    return fill_transaction_from_price(fill_type_from_title(listings)).withColumn(
        "place", _normalized_neighbourhood()
    )


def _log_residual(actual: Column, expected: Column) -> Column:
    """Return the absolute log residual, or `_MAX_SURPRISE` if `actual` is zero or negative."""
    return F.when(actual <= 0, _MAX_SURPRISE).otherwise(
        F.abs(F.log(actual) - F.log(expected))
    )


def _normalized_neighbourhood() -> Column:
    return F.lower(strip_whitespace(F.col("quartier")))


def _compute_neighbourhood_sizes(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return listing counts (`ville, place, place_size`) and their listing-weighted mean per city (`ville, usual_size`)."""
    located_df = drop_incomplete(listings, ["ville", "quartier"]).withColumn(
        "place", _normalized_neighbourhood()
    )
    sizes = materialize(
        located_df.groupBy("ville", "place").agg(
            F.expr("double(count(*)) AS place_size")
        )
    )
    typical_size = F.expr(
        "sum(place_size * place_size) / sum(place_size) AS usual_size"
    )
    return sizes, materialize(sizes.groupBy("ville").agg(typical_size))
