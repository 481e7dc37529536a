import random

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, collect_column, collect_sorted_rows
from zellige.operators import outliers
from zellige.operators.columns import create_literal_df
from zellige.operators.quantiles import (
    compute_column_quantiles,
    compute_group_quantiles,
)
from zellige.plans.rules import OUTLIER_COLUMNS
from zellige.queries.cleaning import iqr_filter_until_stable

PROBABILITIES = {"least": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "greatest": 1}


def generate_samples():
    rng = random.Random(3)
    return {
        "one": [5.0],
        "two": [-1.0, 4.0],
        "mostly_equal": [7.0] * 500 + [1.0, 9.0],
        "signed_zeros": [-0.0, 0.0, -1e-300, 5e-324, 1e-300, 0.0],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-200, 200) for _ in range(400)
        ],
        "crowded": [1.7e9 + rng.random() for _ in range(1001)],
        "nested": [1e6, 1e6 + 1e-9, 1e6 + 1e-4, 1e6 + 10]
        + [1e6 + step * 2.0**-33 for step in range(1, 200)],
        None: [1.0, 2.0, 4.0, 10.0],
    }


def test_group_quantiles_are_exact_for_any_distribution(spark, as_on_a_cluster):
    records = [
        (name, value)
        for name, values in generate_samples().items()
        for value in [*values, None, float("nan")]
    ]
    df = create_literal_df(
        spark, [*records, ("no_values", None)], "name string, value double"
    )
    expected = [
        (
            name,
            "value",
            len(values),
            *np.quantile(values, list(PROBABILITIES.values()), method="lower"),
        )
        for name, values in generate_samples().items()
    ]
    assert set(
        collect_sorted_rows(
            compute_group_quantiles(
                df, ["name"], ["value"], PROBABILITIES, interpolate=False
            )
        )
    ) == set(expected)


@pytest.mark.parametrize("name", ["two", "wide", "crowded", "nested"])
def test_weighted_column_quantiles_interpolate_like_numpy(spark, name):
    values = generate_samples()[name]
    weights = [1 + index % 3 for index in range(len(values))]
    df = create_literal_df(
        spark,
        [(v, None, w) for v, w in zip(values, weights)],
        "full double, empty double, times int",
    )
    actual = compute_column_quantiles(
        df, ["full", "empty"], PROBABILITIES, weight="times"
    )
    expected = np.quantile(np.repeat(values, weights), list(PROBABILITIES.values()))
    assert list(actual["full"].values.values()) == pytest.approx(expected, rel=1e-15)
    assert (actual["empty"].count, set(actual["empty"].values.values())) == (0, {None})


def test_zero_iqr_keeps_only_values_equal_to_quartile(spark):
    df = create_literal_df(
        spark, enumerate([2, 2, 2, 2, 3, None]), "place int, value int"
    )
    assert (
        collect_column(outliers.flag_outliers(df, ["value"]), "keep", "place")
        == [True] * 4 + [False] * 2
    )


def test_outlier_filter_drops_every_row_when_column_is_all_null(spark):
    df = create_literal_df(
        spark, [(1, 1.0, None), (2, 1.0, None)], "place int, full double, empty double"
    )
    assert outliers.drop_outliers(df, ["full", "empty"]).isEmpty()
    assert collect_column(
        outliers.flag_outliers_iteratively(df, ["full", "empty"], "removed"),
        "removed",
        "place",
    ) == [1, 1]


def brute_force_remove_outliers(pdf, columns):
    removal_iterations, remaining_pdf, iteration = {}, pdf, 1
    while True:
        q1 = remaining_pdf[columns].quantile(0.25)
        q3 = remaining_pdf[columns].quantile(0.75)
        in_bounds = (
            remaining_pdf[columns].ge(q1 - 1.5 * (q3 - q1))
            & remaining_pdf[columns].le(q3 + 1.5 * (q3 - q1))
        ).all(axis=1)
        if in_bounds.all():
            return [
                (row_id, removal_iterations.get(row_id)) for row_id in pdf["row_id"]
            ]
        removal_iterations |= dict.fromkeys(
            remaining_pdf.loc[~in_bounds, "row_id"], iteration
        )
        remaining_pdf = remaining_pdf[in_bounds]
        iteration = iteration + 1


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_iterative_iqr_filter_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force_remove_outliers(
        pd.read_parquet(f"{data_dir}/annonces.parquet"), OUTLIER_COLUMNS
    )
    assert_same_rows(iqr_filter_until_stable(spark, data_dir), expected)


def test_iterative_iqr_filter_runs_until_convergence(spark):
    pdf = pd.DataFrame({"row_id": range(300), "value": 3.0 ** np.arange(300)})
    expected = brute_force_remove_outliers(pdf, ["value"])
    assert max(iteration or 0 for _, iteration in expected) > 12
    df = create_literal_df(
        spark, pdf.itertuples(index=False), "row_id bigint, value double"
    )
    assert_same_rows(
        outliers.flag_outliers_iteratively(df, ["value"], "removed").drop("value"),
        expected,
    )
