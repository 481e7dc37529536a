"""Estimate a listing's price from its area, transaction type, property type and location."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.functions.numbers import clamp
from zellige.models.training import log_area_bucket
from zellige.operators.median_effects import Grouping, MedianEffects
from zellige.sources.tables import TableFolder

_GROUPINGS = (
    Grouping("by_transaction", ["transaction", "has_area"]),
    Grouping(
        "by_type_and_size", ["transaction", "type_bien", "area_band"], prior_rows=1
    ),
    Grouping("by_city", ["ville"], prior_rows=2),
    Grouping("by_neighbourhood", ["ville", "quartier"], prior_rows=3),
)
# Bound the exponent so that exp() returns a finite, positive double.
_MAX_EXPONENT = 700.0


class PriceModel:
    """Models price as area times factors for transaction type, property type and size, city and neighbourhood."""

    columns = ("prix", "surface", "transaction", "type_bien", "ville", "quartier")

    def __init__(self, folder: TableFolder):
        self.folder = folder
        self._effects = MedianEffects(folder, _GROUPINGS)

    def fit(self, listings: DataFrame) -> Self:
        self._effects.fit(
            _with_area_keys(listings.filter("prix > 0")), F.log("prix") - _log_area()
        )
        return self

    def predict(self, listings: DataFrame) -> DataFrame:
        log_price = F.col("predicted_prix") + _log_area()
        price = F.exp(clamp(log_price, -_MAX_EXPONENT, _MAX_EXPONENT))
        predictions = self._effects.predict(_with_area_keys(listings), "predicted_prix")
        return predictions.withColumn("predicted_prix", price).drop(
            "has_area", "area_band"
        )

    def score(self, predictions: DataFrame) -> DataFrame:
        return predictions.filter("prix > 0").selectExpr(
            "count(*) AS listings",
            "percentile_approx(abs(predicted_prix - prix) / prix, 0.5) AS median_relative_error",
        )


def _log_area() -> Column:
    """Return log(area), or 0 if the area is missing or invalid, in which case effects model the total price."""
    return F.coalesce(F.log("surface"), F.lit(0.0))


def _with_area_keys(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {"has_area": F.log("surface").isNotNull(), "area_band": log_area_bucket(1)}
    )
