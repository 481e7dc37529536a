import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_column, settings
from zellige.operators.columns import create_literal_df
from zellige.operators.gaps import fill_from_neighbours
from zellige.operators.ordering import (
    RANGE_ID,
    add_row_numbers,
    range_partition_and_sort,
)
from zellige.operators.periods import build_validity_periods


def test_row_numbers_are_consecutive_and_hot_key_spans_range_partitions(
    spark, as_on_a_cluster
):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id % 10 < 8 THEN 'hot' WHEN id % 10 = 8 THEN 'a' END AS label"
    )
    order_by = [F.asc_nulls_last("label"), F.desc("id")]
    assert collect_column(
        add_row_numbers(df, order_by, "position", start=-3), "position", order_by
    ) == list(range(-3, 4997))
    assert (
        max(
            size
            for _, size in range_partition_and_sort(df, order_by)
            .groupBy(RANGE_ID)
            .count()
            .collect()
        )
        < 2000
    )


def test_add_row_numbers_handles_empty_input(spark):
    assert add_row_numbers(spark.range(0), ["id"], "position").collect() == []


@pytest.mark.parametrize("bits", [10, 20, 40, 63])
def test_forward_and_backward_fill_handle_gaps_of_any_length(
    spark, as_on_a_cluster, bits
):
    rng = random.Random(bits)
    positions = sorted(
        {
            rng.choice([-1, 1]) * rng.getrandbits(rng.randint(1, bits))
            for _ in range(600)
        }
    )
    values = pd.Series(
        [f"v{position}" if rng.random() < 0.04 else None for position in positions]
    )
    df = create_literal_df(spark, zip(positions, values), "place bigint, value string")
    filled_df = fill_from_neighbours(
        df, "value", "place", forward="earlier", backward="later"
    )
    assert_same_rows(filled_df, zip(positions, values, values.ffill(), values.bfill()))


def test_backward_fill_only(spark):
    df = create_literal_df(
        spark, enumerate([None, 1, None, 3, None]), "place int, value int"
    )
    filled_df = fill_from_neighbours(df, "value", "place", backward="later")
    assert filled_df.columns == ["place", "value", "later"]
    assert collect_column(filled_df, "later", "place") == [1, 1, 3, 3, None]


def brute_force_periods(records):
    latest_values = {
        (key, time): value
        for _, key, time, value in sorted(records)
        if None not in (key, value)
    }
    for key, observations in itertools.groupby(
        sorted(latest_values), key=lambda observation: observation[0]
    ):
        starts = [
            (value, next(run)[1])
            for value, run in itertools.groupby(observations, key=latest_values.get)
        ]
        ends = [time for _, time in starts[1:]] + [None]
        for version, (start, end) in enumerate(zip(starts, ends), start=1):
            yield key, version, *start, end


@pytest.mark.parametrize("steady_for", [1, 40, 700, 5000])
def test_hot_key_validity_periods_are_merged_across_range_partitions(
    spark, as_on_a_cluster, steady_for
):
    rng = random.Random(steady_for)
    records = []
    for message_id in range(3000):
        key = rng.choice(["hot", "hot", "warm", None, f"cold{rng.randrange(200)}"])
        time = rng.randrange(2000)
        value = (
            rng.choice([1.0, 2.0, None])
            if steady_for == 1
            else float(time // steady_for % 2)
        )
        records.append((message_id, key, time, value))
    df = create_literal_df(
        spark, records, "message int, key string, time int, value double"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert_same_rows(
            build_validity_periods(df, "key", "time", "value", "message"),
            brute_force_periods(records),
        )
