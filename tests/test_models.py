"""Evaluate the models on held-out listings against simple baselines."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import DEFAULT_LISTING, create_export, collect_sorted_rows
from zellige.models.bedrooms import BedroomModel
from zellige.models.forecast import forecast_daily_counts
from zellige.models.prices import PriceModel
from zellige.models.property_types import FEATURE_COUNTS, PropertyTypeModel
from zellige.models.segments import FEATURES, SegmentModel, extract_sale_features
from zellige.models.suspicion import compute_suspicion_scores
from zellige.models.training import SCORE_TABLE, prepare_model_data
from zellige.operators.columns import create_literal_df
from zellige.operators.series import count_by_day
from zellige.plans.schema import EXPORT, LISTING_COLUMNS, SUBMISSIONS
from zellige.queries import dashboards, inputs, learning


def as_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def listings(spark, sample_dir):
    return prepare_model_data(inputs.read_export(spark, sample_dir), LISTING_COLUMNS)


@pytest.fixture
def unknown_listing(spark):
    return create_export(spark, [dict.fromkeys(DEFAULT_LISTING)])


def test_property_type_model(spark, sample_dir, folder, listings, unknown_listing):
    predictions_df = learning.learned_property_type(spark, sample_dir, folder.root)
    holdout_pdf = as_pandas(predictions_df.where("held_out AND type_bien <> ''"))
    accuracy = (holdout_pdf["predicted_type"] == holdout_pdf["type_bien"]).mean()
    assert accuracy >= 0.85
    assert folder.read(SCORE_TABLE).first()["accuracy"] == pytest.approx(accuracy)

    saved_model = PropertyTypeModel(folder)
    perturbed_df = listings.withColumns(
        {"titre": F.upper("titre"), "type_bien": F.lit("Riad")}
    )
    output_columns = ["row_id", "predicted_type"]
    assert collect_sorted_rows(
        saved_model.predict(perturbed_df).select(output_columns)
    ) == collect_sorted_rows(predictions_df.select(output_columns))
    assert saved_model.predict(unknown_listing).first()["predicted_type"] is not None


def test_property_type_model_handles_many_classes_and_respects_max_examples(
    spark, folder
):
    words = ["".join(letters) for letters in product("abcdefghijkl", repeat=3)][:1500]
    listings_df = create_export(
        spark,
        [{"type_bien": word.upper(), "titre": f"Beau {word}"} for word in words * 2],
    )
    model = PropertyTypeModel(folder).fit(listings_df)
    assert model.score(model.predict(listings_df)).first()["accuracy"] == 1
    PropertyTypeModel(folder, max_examples=300).fit(listings_df)
    (example_count,) = (
        folder.read(FEATURE_COUNTS).where("clue IS NULL").agg(F.sum("listings")).first()
    )
    assert example_count == pytest.approx(300, abs=60)


def test_property_type_model_warns_and_predicts_blank_without_labels(
    folder, unknown_listing, caplog
):
    assert (
        PropertyTypeModel(folder)
        .fit(unknown_listing)
        .predict(unknown_listing)
        .first()["predicted_type"]
        == ""
    )
    assert "no listing has a property type" in caplog.text


def test_bedroom_model(spark, sample_dir, folder, listings, unknown_listing):
    predictions_df = learning.learned_bedroom_imputation(spark, sample_dir, folder.root)
    pdf = as_pandas(
        predictions_df.join(listings.select("row_id", "type_bien"), "row_id")
    )
    assert pdf["predicted_chambres"].between(0, 10).all()
    valid_pdf = pdf[pdf["nb_chambres"].between(0, 10)]
    train_pdf = valid_pdf[~valid_pdf["held_out"]]
    holdout_pdf = valid_pdf[valid_pdf["held_out"]]
    type_medians = holdout_pdf["type_bien"].map(
        train_pdf.groupby("type_bien")["nb_chambres"].median()
    )
    baseline_error = (
        (
            type_medians.fillna(train_pdf["nb_chambres"].median())
            - holdout_pdf["nb_chambres"]
        )
        .abs()
        .mean()
    )
    assert (
        holdout_pdf["predicted_chambres"] - holdout_pdf["nb_chambres"]
    ).abs().mean() <= 0.75 * baseline_error
    assert (
        0
        <= BedroomModel(folder).predict(unknown_listing).first()["predicted_chambres"]
        <= 10
    )


def test_price_model(spark, sample_dir, folder, listings, unknown_listing):
    predictions_df = learning.learned_price_estimate(spark, sample_dir, folder.root)
    pdf = as_pandas(
        predictions_df.join(
            listings.select("row_id", "transaction").fillna("unknown"), "row_id"
        )
    )
    assert (np.isfinite(pdf["predicted_prix"]) & (pdf["predicted_prix"] > 0)).all()
    valid_pdf = pdf[pdf["prix"] > 0]
    train_pdf = valid_pdf[~valid_pdf["held_out"]]
    holdout_pdf = valid_pdf[valid_pdf["held_out"]]
    baseline = (
        holdout_pdf["transaction"]
        .map(train_pdf.groupby("transaction")["prix"].median())
        .fillna(train_pdf["prix"].median())
    )
    baseline_error = (baseline / holdout_pdf["prix"] - 1).abs().median()
    assert (
        holdout_pdf["predicted_prix"] / holdout_pdf["prix"] - 1
    ).abs().median() <= 0.7 * baseline_error

    saved_model = PriceModel(folder)
    output_columns = ["row_id", "predicted_prix"]
    assert collect_sorted_rows(
        saved_model.predict(listings.drop("prix")).select(output_columns)
    ) == collect_sorted_rows(predictions_df.select(output_columns))
    assert saved_model.predict(unknown_listing).first()["predicted_prix"] > 0


@pytest.mark.parametrize(
    "query",
    [
        learning.learned_property_type,
        learning.learned_bedroom_imputation,
        learning.learned_price_estimate,
    ],
)
def test_all_edge_case_listings_get_predictions(spark, awkward_dir, query):
    predictions_pdf = as_pandas(query(spark, awkward_dir))
    assert (
        len(predictions_pdf)
        == inputs.read_export(spark, awkward_dir)
        .select("annonce_id")
        .distinct()
        .count()
    )
    assert predictions_pdf.iloc[:, -1].notna().all()


def test_market_segments(spark, sample_dir):
    properties_pdf = as_pandas(extract_sale_features(inputs.star(spark, sample_dir)))
    pdf = properties_pdf.merge(
        as_pandas(learning.learned_market_segments(spark, sample_dir)), how="outer"
    )
    features = pdf[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(pdf["segment"]).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert pdf["distance"].to_numpy() == pytest.approx(
        distances[pdf.index, pdf["segment"] - 1]
    )
    assert (distances.argmin(axis=1) + 1 == pdf["segment"]).mean() >= 0.95
    assert (pdf["distance"] ** 2).sum() <= 0.42 * (scaled_features**2).to_numpy().sum()


@pytest.mark.parametrize("count", [0, 3])
def test_segment_model_handles_empty_input_and_identical_rows(spark, folder, count):
    properties_df = spark.range(count).select(
        F.col("id").alias("annonce_id"), *(F.lit(0.1).alias(n) for n in FEATURES)
    )
    segments_df = SegmentModel(folder).fit(properties_df).assign(properties_df)
    assert collect_sorted_rows(segments_df) == [
        (listing_id, 1, 0.0) for listing_id in range(count)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "larger_sample_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = as_pandas(learning.listing_volume_forecast(spark, data_dir)).pivot(
        index="day", columns="ville"
    )
    history_pdf = as_pandas(dashboards.daily_listing_trend(spark, data_dir)).pivot(
        index="day", columns="ville"
    )["listings"]
    actual = pdf["actual"].to_numpy()
    forecast = pdf["forecast"].to_numpy()
    assert (actual[:28] == history_pdf.to_numpy()[-28:]).all() and np.isnan(
        actual[28:]
    ).all()
    assert len(forecast) == 56 and (forecast >= 0).all()
    baseline = np.tile(history_pdf.to_numpy()[-35:-28], (4, 1))
    assert ((forecast[:28] - actual[:28]) ** 2).mean() < (
        (baseline - actual[:28]) ** 2
    ).mean()


def test_forecast_ignores_holdout_period_and_bulk_import_spike(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(98)]
    counts = (
        {day: 2 if day.weekday() == 6 else 9 for day in days[:70]}
        | {days[60]: 900}
        | dict.fromkeys(days[70:], 50)
    )
    records = [("Rabat", day) for day, count in counts.items() for _ in range(count)]
    df = create_literal_df(spark, records, "ville string, on date")
    for row in forecast_daily_counts(count_by_day(df, "ville", F.col("on"))).collect():
        assert row["forecast"] == pytest.approx(2 if row["day"].weekday() == 6 else 9)


def test_injected_anomalies_are_flagged_with_low_overall_flag_rate(
    spark, larger_sample_dir, folder
):
    export_df = inputs.read_export(spark, larger_sample_dir)
    most_common_district = (
        export_df.where("ville = 'Rabat'").select(F.mode("quartier")).first()[0]
    )
    unknown_district = {"quartier": "Un quartier d'ailleurs"}
    valid_listing = {
        "quartier": most_common_district,
        "prix": 1_300_000.0,
        "titre": "Bel appartement 80 m²",
    }
    # Each synthetic listing has one cross-field inconsistency, although every value is plausible on its own.
    anomalies = {
        "price": {"transaction": "Location"},
        "area": {"titre": "Bel appartement 210 m²"},
        "rooms": {
            "nb_chambres": 7.0,
            "surface": 25.0,
            "prix": 400_000.0,
            "titre": "Bel appartement",
        },
        "type": {"titre": "Parcelle de terrain constructible, deux façades"},
    }
    injected_df = create_export(
        spark,
        [
            {**valid_listing, **overrides, "row_id": -index, "annonce_id": name}
            for index, (name, overrides) in enumerate(
                {**anomalies, "honest": {}, "place": unknown_district}.items(), start=1
            )
        ],
    )
    scores_pdf = as_pandas(
        compute_suspicion_scores(
            prepare_model_data(export_df.unionByName(injected_df), LISTING_COLUMNS),
            folder,
        )
    )
    flagged_pdf = scores_pdf[scores_pdf["suspicious"]]
    assert dict(
        flagged_pdf.loc[
            flagged_pdf["row_id"] < 0, ["annonce_id", "main_reason"]
        ].to_numpy()
    ) == {n: n for n in anomalies}
    # A location mismatch raises the score but is not enough on its own to flag the listing.
    mismatched_row, control_row = (
        scores_pdf[scores_pdf["annonce_id"] == name].iloc[0]
        for name in ("place", "honest")
    )
    assert (
        mismatched_row["main_reason"] == "place"
        and mismatched_row["place_surprise"] > control_row["place_surprise"] + 3
    )
    assert len(flagged_pdf) < 0.1 * len(scores_pdf)


def test_submissions_with_corrupted_prices_get_higher_suspicion_scores(
    spark, sample_dir, folder
):
    submissions_pdf = as_pandas(inputs.read_submissions(spark, sample_dir))
    # Deliberately corrupt every fifth submission by giving it the previous row's price.
    is_corrupted = (submissions_pdf.index % 5 == 1) & submissions_pdf[
        "prix"
    ].shift().notna()
    submissions_pdf["prix"] = submissions_pdf["prix"].mask(
        is_corrupted, submissions_pdf["prix"].shift()
    )
    folder.replace(EXPORT.name, inputs.read_export(spark, sample_dir))
    submissions_pdf.to_parquet(folder.path(SUBMISSIONS.name))

    scores_pdf = as_pandas(learning.submitted_listing_scores(spark, folder.root))
    scores_pdf = submissions_pdf[["row_id"]].merge(scores_pdf, validate="one_to_one")
    assert len(scores_pdf) == len(submissions_pdf)
    ranks = scores_pdf["price_surprise"].rank(pct=True)
    is_suspicious = scores_pdf["suspicious"]
    assert ranks[is_corrupted].mean() - ranks[~is_corrupted].mean() > 0.25
    assert is_suspicious[is_corrupted].mean() > 4 * is_suspicious[~is_corrupted].mean()
