"""Predict the number of bedrooms from the property type and area."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.functions.numbers import clamp
from zellige.models.training import log_area_bucket
from zellige.operators.median_effects import Grouping, MedianEffects
from zellige.sources.tables import TableFolder

MAX_BEDROOMS = 10

# Areas outside this range are placeholders, or land plots whose size is unrelated to the room count.
_VALID_AREA_RANGE = (10, 1_000)
_GROUPINGS = (
    Grouping("by_type", ["type_bien", "has_area"]),
    Grouping("by_type_and_size", ["type_bien", "has_area", "area_band"], prior_rows=10),
)


class BedroomModel:
    """Predicts bedrooms as area times the property type's median bedrooms per unit area, adjusted by area bucket.

    Bedroom counts outside 0 to 10 are treated as data entry errors and excluded from training and evaluation.
    """

    columns = ("nb_chambres", "type_bien", "surface")

    def __init__(self, folder: TableFolder):
        self.folder = folder
        self._effects = MedianEffects(folder, _GROUPINGS)

    def fit(self, listings: DataFrame) -> Self:
        self._effects.fit(
            _with_area_keys(_filter_valid_bedroom_counts(listings)),
            F.col("nb_chambres") / _area_in_hundreds_of_m2(),
        )
        return self

    def predict(self, listings: DataFrame) -> DataFrame:
        bedrooms = clamp(
            F.rint(F.col("predicted_chambres") * _area_in_hundreds_of_m2()),
            0,
            MAX_BEDROOMS,
        ).cast("bigint")
        predictions = self._effects.predict(
            _with_area_keys(listings), "predicted_chambres"
        )
        return predictions.withColumn("predicted_chambres", bedrooms).drop(
            "has_area", "area_band"
        )

    def score(self, predictions: DataFrame) -> DataFrame:
        return _filter_valid_bedroom_counts(predictions).selectExpr(
            "count(*) AS listings",
            "avg(abs(predicted_chambres - nb_chambres)) AS mean_absolute_error",
        )


def _filter_valid_bedroom_counts(listings: DataFrame) -> DataFrame:
    return listings.filter(F.col("nb_chambres").between(0, MAX_BEDROOMS))


def _has_area() -> Column:
    return F.coalesce(F.col("surface").between(*_VALID_AREA_RANGE), F.lit(False))


def _area_in_hundreds_of_m2() -> Column:
    """Return area / 100, or 1 if the area is missing or invalid, in which case effects are absolute bedroom counts."""
    return F.when(_has_area(), F.col("surface") / 100).otherwise(1.0)


def _with_area_keys(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {"has_area": _has_area(), "area_band": log_area_bucket(5)}
    )
