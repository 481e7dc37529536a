import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.support import assert_same_rows, settings
from zellige.operators.columns import create_literal_df
from zellige.operators.fixed_effects import fit_period_effects
from zellige.queries import inputs
from zellige.queries.dashboards import mix_adjusted_price_index

SCHEMA = "series string, stratum string, period int, value double"


def fit_least_squares_effects(pdf):
    """Fit one dummy per stratum and period. Yield effects relative to the first period, or None if not identifiable."""
    for series, series_pdf in pdf.groupby("series"):
        period_dummies = pd.get_dummies(series_pdf["period"], dtype=float)
        design_matrix = np.hstack(
            [
                period_dummies,
                pd.get_dummies(series_pdf["stratum"], dummy_na=True, dtype=float),
            ]
        )
        pseudoinverse = np.linalg.pinv(design_matrix, rcond=1e-10)
        effects = pseudoinverse @ series_pdf["value"].to_numpy()
        projection = pseudoinverse @ design_matrix
        for index, period in enumerate(period_dummies.columns):
            contrast = np.eye(len(effects))[index] - np.eye(len(effects))[0]
            is_identifiable = np.allclose(contrast @ projection, contrast, atol=1e-8)
            yield series, period, int(period_dummies[period].sum()), (
                float(contrast @ effects) if is_identifiable else None
            )


def compute_period_effects(spark, records):
    return fit_period_effects(
        create_literal_df(spark, records, SCHEMA),
        "series",
        ["stratum"],
        F.col("period"),
        F.col("value"),
    )


def test_period_effect_is_zero_for_mix_shift_and_null_for_disconnected_periods(spark):
    records = [
        *[("sales", "cheap", 1, 1.0)] * 9,
        ("sales", "dear", 1, 5.0),
        ("sales", "cheap", 2, 1.0),
        *[("sales", "dear", 2, 5.0)] * 9,
        ("sales", None, 2, 3.0),
        ("sales", "apart", 3, 8.0),
        ("sales", "apart", 4, 9.0),
        ("sales", None, 5, 3.5),
        ("rents", "cheap", 4, 2.0),
    ]
    expected = [(1, 10, 0.0), (2, 11, 0.0), (3, 1, None), (4, 1, None), (5, 1, 0.5)]
    assert_same_rows(
        compute_period_effects(spark, records),
        [("rents", 4, 1, 0.0), *(("sales", *row) for row in expected)],
    )


def test_period_effects_match_dense_fit_with_small_arrow_batches(
    spark, as_on_a_cluster
):
    rng = random.Random(2)
    records = [
        (
            rng.choice("aaaab"),
            f"s{rng.randrange(90)}",
            rng.randrange(25),
            rng.gauss(9, 2),
        )
        for _ in range(250)
    ]
    expected = fit_least_squares_effects(
        pd.DataFrame(records, columns=["series", "stratum", "period", "value"])
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(compute_period_effects(spark, records), expected)


def test_price_index_matches_dense_fit_on_sample_warehouse(spark, sample_dir):
    facts_pdf = inputs.star(spark, sample_dir).flat().toArrow().to_pandas()
    facts_pdf = facts_pdf[facts_pdf["prix_m2"] > 0].dropna(
        subset=["annee", "ville", "type_bien", "type_transaction"]
    )
    observations_pdf = pd.DataFrame(
        {
            "series": facts_pdf["type_transaction"],
            "stratum": facts_pdf.groupby(
                ["ville", "quartier", "type_bien"], dropna=False
            ).ngroup(),
            "period": (facts_pdf["annee"] * 100 + facts_pdf["mois"]).astype(int),
            "value": np.log(facts_pdf["prix_m2"]),
        }
    )
    expected = [
        (
            series,
            *divmod(period, 100),
            listing_count,
            None if effect is None else 100 * np.exp(effect),
        )
        for series, period, listing_count, effect in fit_least_squares_effects(
            observations_pdf
        )
    ]
    assert_same_rows(mix_adjusted_price_index(spark, sample_dir), expected)
