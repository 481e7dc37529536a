"""Market segmentation of properties for sale by unit price, area and age."""

from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.operators.columns import aggregate_to_rows, create_literal_df
from zellige.plans.rules import SALE
from zellige.plans.star import Star
from zellige.session import run_concurrently
from zellige.sources.scratch import materialize, scratch_scope
from zellige.sources.tables import Table, TableFolder

FEATURES = ("log_prix_m2", "log_surface", "age")

_SCALING = Table(
    "scaling", {"feature": "string", "mean": "double", "deviation": "double"}
)
_SEGMENTS = Table(
    "segments",
    {"segment": "bigint", "centre": "array<double>", "mean_point": "array<double>"},
)
_CELLS_PER_DEVIATION = 8

type Point = list[float]


def extract_sale_features(star: Star) -> DataFrame:
    """Return `annonce_id` and the feature columns for sale listings with no missing features."""
    sales = star.listings("type_transaction", "surface", "age_estime").filter(
        F.col("type_transaction") == SALE
    )
    features = (F.log("prix_m2"), F.log("surface"), F.col("age_estime").cast("double"))
    return sales.select(
        "annonce_id", *(expr.alias(name) for name, expr in zip(FEATURES, features))
    ).dropna()


class SegmentModel:
    """K-means clustering on standardised features.

    Points are pre-aggregated into weighted cells of a fine grid in one scan, so the iterations read only the cells.
    """

    def __init__(self, folder: TableFolder, num_segments: int = 6, seed: int = 1):
        self._folder = folder
        self._kmeans = KMeans(
            k=num_segments, seed=seed, weightCol="weight", tol=0.01, maxIter=50
        )

    def fit(self, features_df: DataFrame) -> Self:
        """Fit the model and save the scaling statistics and each segment's cluster centre and exact mean."""
        spark = features_df.sparkSession
        moments = {
            name: {"mean": F.avg(name), "deviation": F.stddev_pop(name)}
            for name in FEATURES
        }
        scaling = aggregate_to_rows(features_df, "feature", moments).collect()
        scaled_df = _standardize(features_df, scaling)

        segments = []
        if scaling[0]["mean"] is not None:
            centres = self._find_centres(scaled_df)
            means = (
                scaled_df.groupBy(_nearest_segment(centres))
                .agg(F.array(*map(F.avg, FEATURES)))
                .collect()
            )
            segments = [
                (segment_id, centres[segment_id], mean_point)
                for segment_id, mean_point in means
            ]
        run_concurrently(
            spark,
            lambda: self._folder.replace(
                _SCALING.name,
                create_literal_df(spark, scaling, _SCALING.schema).coalesce(1),
            ),
            lambda: self._folder.replace(
                _SEGMENTS.name,
                create_literal_df(spark, segments, _SEGMENTS.schema).coalesce(1),
            ),
        )
        return self

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Return each `annonce_id` with its nearest `segment` and its `distance` to that segment's mean."""
        scaled_df = _standardize(features_df, self._folder.read(_SCALING).collect())
        segments = self._folder.read(_SEGMENTS).collect()
        segment = (
            _nearest_segment({segment_id: centre for segment_id, centre, _ in segments})
            if segments
            else F.lit(None)
        )
        distances = [
            F.when(F.col("segment") == segment_id, _squared_distance(mean))
            for segment_id, _, mean in segments
        ]
        return scaled_df.withColumn("segment", segment.cast("bigint")).select(
            "annonce_id",
            "segment",
            F.sqrt(F.coalesce(*distances, F.lit(None))).alias("distance"),
        )

    def _find_centres(self, scaled_df: DataFrame) -> dict[int, Point]:
        grid_keys = [F.floor(F.col(name) * _CELLS_PER_DEVIATION) for name in FEATURES]
        cells = scaled_df.groupBy(grid_keys).agg(
            F.array(*map(F.avg, FEATURES)).alias("point"), F.count("*").alias("weight")
        )
        with scratch_scope(scaled_df.sparkSession):
            training_df = materialize(cells.select("point", "weight"))
            centres = [
                row["point"] for row in training_df.take(self._kmeans.getK() + 1)
            ]
            if len(centres) > self._kmeans.getK():
                model = self._kmeans.fit(
                    training_df.withColumn("features", array_to_vector(F.col("point")))
                )
                centres = [centre.tolist() for centre in model.clusterCenters()]
        return dict(enumerate(sorted(centres), start=1))


def _standardize(
    features_df: DataFrame, scaling: list[tuple[str, float | None, float | None]]
) -> DataFrame:
    return features_df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in scaling
        }
    )


def _squared_distance(point: Point) -> Column:
    deltas = [F.col(name) - coordinate for name, coordinate in zip(FEATURES, point)]
    return sum(delta * delta for delta in deltas)


def _nearest_segment(centres: dict[int, Point]) -> Column:
    candidates = [
        F.struct(
            _squared_distance(centre).alias("distance"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centre in centres.items()
    ]
    return F.array_min(F.array(*candidates))["segment"]
