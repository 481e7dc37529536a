"""Test that each estimate is within its stated error bound of the exact result."""

import pandas as pd
import pytest

from zellige.operators import sketches
from zellige.plans.rules import OUTLIER_COLUMNS
from zellige.plans.schema import LISTING_COLUMNS
from zellige.queries import dashboards, inputs, profiling


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def export(data_dir):
    return pd.read_parquet(f"{data_dir}/annonces.parquet")


def assert_near_rank(values, estimate, probability, rank_error):
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def test_approx_iqr_bounds(spark, data_dir, export):
    estimates = profiling.approx_iqr_bounds(spark, data_dir).collect()
    assert [row["column_name"] for row in estimates] == OUTLIER_COLUMNS
    for column, count, q1, q3, lower, upper in estimates:
        values = export[column].dropna()
        assert_near_rank(values, q1, 0.25, 0.001)
        assert_near_rank(values, q3, 0.75, 0.001)
        assert (count, lower, upper) == (
            len(values),
            q1 - 1.5 * (q3 - q1),
            q3 + 1.5 * (q3 - q1),
        )


def test_approx_unit_price_quantiles(spark, data_dir):
    prices_by_group = {}
    for fact in (
        inputs.star(spark, data_dir)
        .listings("ville", "type_transaction")
        .dropna(subset="prix_m2")
        .collect()
    ):
        prices_by_group.setdefault(
            (fact["ville"], fact["type_transaction"]), []
        ).append(fact["prix_m2"])
    for (
        city,
        transaction,
        listing_count,
        *estimates,
    ) in dashboards.approx_price_quantiles(spark, data_dir).collect():
        values = pd.Series(prices_by_group.pop((city, transaction)))
        assert listing_count == len(values)
        for estimate, probability in zip(estimates, [0.1, 0.5, 0.9], strict=True):
            assert_near_rank(values, estimate, probability, 0.01)
    assert not prices_by_group


def test_approx_distinct_counts(spark, data_dir, export):
    estimates = profiling.approx_distinct_profile(spark, data_dir).collect()
    assert [row["column_name"] for row in estimates] == LISTING_COLUMNS
    for column, non_null_count, estimate in estimates:
        assert non_null_count == export[column].count()
        assert estimate == pytest.approx(export[column].nunique(), rel=0.05, abs=2)


def test_approx_frequent_prices(spark, data_dir, export):
    counts = export["prix"].value_counts()
    total = export["prix"].count()
    estimates = dict(profiling.approx_frequent_prices(spark, data_dir).collect())
    assert (
        set(counts[counts >= 0.005 * total].index)
        <= set(estimates)
        <= set(counts[counts >= 0.004 * total].index)
    )
    assert all(
        abs(estimate - counts[price]) <= 0.001 * total
        for price, estimate in estimates.items()
    )


def test_sketches_stay_accurate_when_over_capacity_and_merged(spark):
    value_expr = "double(CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END) AS value"
    df = spark.range(0, 1_000_000, numPartitions=16).selectExpr(
        value_expr, "string(NULL) AS empty"
    )
    ((frequent_value, count),) = sketches.estimate_frequent_numbers(
        df, "value", 0.005, 0.001
    ).collect()
    assert (frequent_value, count) == (-1, pytest.approx(5000, abs=1000))
    distinct_counts = [
        row["distinct_estimate"]
        for row in sketches.estimate_distinct(df, ["value", "empty"]).collect()
    ]
    assert distinct_counts == [pytest.approx(991_000, rel=0.03), 0]
