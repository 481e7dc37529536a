import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, collect_sorted_rows, settings
from zellige.operators.joins import (
    fits_broadcast,
    hot_keys,
    lookup_join,
    materialize_with_stats,
    split_by_bloom_filter,
)


@pytest.fixture
def skewed(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(0, 30_000, numPartitions=32).selectExpr("id", key_expr)


@pytest.fixture
def names(spark):
    return spark.range(400).selectExpr(
        "int(nullif(id, 399)) AS key", "concat('name ', id) AS name"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("nulls_match", [True, False])
def test_salted_join_matches_plain_join(
    as_on_a_cluster, skewed, names, how, nulls_match
):
    join_condition = (
        skewed["key"].eqNullSafe(names["key"])
        if nulls_match
        else skewed["key"] == names["key"]
    )
    expected_df = skewed.join(names, join_condition, how).drop(names["key"])
    assert collect_sorted_rows(
        lookup_join(skewed, names, ["key"], how=how, nulls_match=nulls_match)
    ) == collect_sorted_rows(expected_df)


def test_hot_keys_are_spread_across_partitions(spark, as_on_a_cluster, skewed, names):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert len(hot_keys(skewed, ["key"])) == 2
        partition_sizes = (
            lookup_join(skewed, names, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 30_000 / 5


def test_hot_key_from_single_input_partition_is_redistributed(
    spark, as_on_a_cluster, names
):
    clustered_df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "id", "if(id < 10000, 7, id % 500 + 8) AS key"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(clustered_df, names, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = [
            size
            for _, size in joined_df.filter("key = 7").groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 10_000 / 4


def test_empty_table_has_no_hot_keys(skewed):
    assert hot_keys(skewed.filter("id < 0"), ["key"]) == {}


def test_only_tables_within_threshold_are_broadcast(spark, skewed, names):
    assert "BroadcastHashJoin" in get_executed_plan(lookup_join(skewed, names, ["key"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "SortMergeJoin" in get_executed_plan(lookup_join(skewed, names, ["key"]))


def test_small_aggregate_fits_broadcast_after_materialization(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        counts_df = skewed.groupBy("key").count()
        assert not fits_broadcast(counts_df)
        assert fits_broadcast(materialize_with_stats(counts_df))


def test_bloom_filter_split_preserves_rows_without_false_negatives(
    as_on_a_cluster, skewed, names
):
    candidates, unmatched = (
        collect_sorted_rows(df) for df in split_by_bloom_filter(skewed, names, ["key"])
    )
    assert sorted(candidates + unmatched) == collect_sorted_rows(skewed)
    assert {key for _, key in unmatched} == set(range(399, 500))


def test_bloom_filter_split_follows_join_equality_semantics(spark, as_on_a_cluster):
    df = spark.sql(
        "VALUES (double('-0.0'), 'a'), (double('NaN'), NULL), (NULL, NULL), (1D, 'a') AS rows(size, kind)"
    )
    lookup_df = spark.sql(
        "VALUES (0D, 'a'), (double('NaN'), NULL), (NULL, NULL), (NULL, NULL) AS members(size, kind)"
    )
    assert collect_sorted_rows(
        split_by_bloom_filter(df, lookup_df, ["size", "kind"])[1]
    ) == [(1.0, "a")]
    assert (
        split_by_bloom_filter(df, lookup_df.limit(0), ["size", "kind"])[1].count() == 4
    )
