"""Machine learning jobs on the listings. Jobs that train a model save it to `output_dir` for later scoring."""

from pyspark.sql import DataFrame, SparkSession

from zellige.models.bedrooms import BedroomModel
from zellige.models.forecast import forecast_daily_counts
from zellige.models.prices import PriceModel
from zellige.models.property_types import PropertyTypeModel
from zellige.models.segments import SegmentModel, extract_sale_features
from zellige.models.suspicion import compute_suspicion_scores
from zellige.models.training import prepare_model_data, train_and_predict
from zellige.plans.dashboards import daily_counts_by_city
from zellige.plans.rules import standardize_labels
from zellige.plans.schema import LISTING_COLUMNS
from zellige.queries import inputs
from zellige.sources.scratch import materialize


def learned_property_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each listing's property type, to impute types that title keyword matching misses."""
    predictions_df = train_and_predict(
        PropertyTypeModel(inputs.output(spark, output_dir)),
        inputs.read_export(spark, data_dir),
    )
    return predictions_df.select("row_id", "held_out", "type_bien", "predicted_type")


def learned_bedroom_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each listing's bedroom count from its area and property type, improving on the per-type median."""
    predictions_df = train_and_predict(
        BedroomModel(inputs.output(spark, output_dir)),
        inputs.read_export(spark, data_dir),
    )
    return predictions_df.select(
        "row_id", "held_out", "nb_chambres", "predicted_chambres"
    )


def learned_price_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each listing's price, for use when the listed price is missing or unreliable."""
    predictions_df = train_and_predict(
        PriceModel(inputs.output(spark, output_dir)),
        inputs.read_export(spark, data_dir),
    )
    return predictions_df.select("row_id", "held_out", "prix", "predicted_prix")


def learned_market_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster properties for sale into six market segments, as an alternative to the fixed bands."""
    features_df = materialize(extract_sale_features(inputs.star(spark, data_dir)))
    return (
        SegmentModel(inputs.output(spark, output_dir))
        .fit(features_df)
        .assign(features_df)
    )


def listing_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily new listings per city for the next four weeks, with a backtest on the last four."""
    return forecast_daily_counts(daily_counts_by_city(inputs.star(spark, data_dir)))


def suspicious_listing_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each listing's combination of price, area, rooms, location and title."""
    listings_df = prepare_model_data(
        inputs.read_export(spark, data_dir), LISTING_COLUMNS
    )
    return compute_suspicion_scores(listings_df, inputs.output(spark, output_dir))


def submitted_listing_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score listings pending moderation, training only on the export so that submissions cannot bias the models."""
    training_df = prepare_model_data(
        inputs.read_export(spark, data_dir), LISTING_COLUMNS
    )
    submissions_df = standardize_labels(inputs.read_submissions(spark, data_dir))
    return compute_suspicion_scores(
        submissions_df, inputs.output(spark, output_dir), training_df
    )
