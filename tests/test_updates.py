from datetime import datetime

import pytest

from tests.support import (
    assert_matches_sql,
    create_feed,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    collect_shuffle_metrics,
)
from zellige.errors import ConfigurationError
from zellige.operators.columns import create_literal_df
from zellige.plans import updates
from zellige.plans.schema import (
    DIM_PROPERTY,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACT,
    FACT_VERSIONS,
    NAMESPACE,
    STAR_TABLES,
)
from zellige.plans.star import Star
from zellige.queries import inputs
from zellige.queries.updates import warehouse_incremental_load
from zellige.queries.updates_sql import MERGED_FACTS
from zellige.sources.tables import TableFolder

SAVED_AT = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def merged(spark, awkward_dir, tmp_path_factory):
    """Return the warehouse and its star schema after two out-of-order merges: newer versions, then older ones."""
    warehouse = TableFolder(spark, awkward_dir)
    feed_df = inputs.feed(spark, awkward_dir)
    is_newer = "modifie_le >= TIMESTAMP_NTZ '2024-04-03 00:00:00'"
    for predicate in (is_newer, f"NOT {is_newer}"):
        output = TableFolder(spark, str(tmp_path_factory.mktemp("merged")))
        merge_result = updates.merge_updates(
            warehouse, feed_df.filter(predicate), output
        )
        warehouse = output.subfolder(NAMESPACE)
    return warehouse, merge_result.star


def test_stale_versions_are_ignored_and_orphaned_keys_are_not_reused(
    merged, awkward_dir
):
    assert_matches_sql(
        merged[1].flat(),
        f"SELECT * EXCLUDE (action) FROM ({MERGED_FACTS})",
        awkward_dir,
    )


def test_existing_members_keep_surrogate_keys_and_new_members_are_unique(
    spark, merged, awkward_dir
):
    for dimension in DIMENSIONS:
        before, after = (
            set(collect_sorted_rows(star.read(dimension)))
            for star in (inputs.star(spark, awkward_dir), merged[1])
        )
        new_members = [member[1:] for member in after - before]
        assert before < after
        assert len(set(new_members) - {member[1:] for member in before}) == len(
            new_members
        )


def test_feed_replay_is_idempotent(spark, merged, awkward_dir, folder):
    updates.merge_updates(merged[0], inputs.feed(spark, awkward_dir), folder)
    before = Star.stored(merged[0])
    after = Star.stored(folder.subfolder(NAMESPACE))
    for table in (*STAR_TABLES, FACT_VERSIONS):
        assert collect_sorted_rows(after.read(table)) == collect_sorted_rows(
            before.read(table)
        )


def test_merge_refuses_to_overwrite_its_input(spark, folder):
    with pytest.raises(ConfigurationError):
        updates.merge_updates(
            folder.subfolder(f"{NAMESPACE}/"), create_feed(spark, []), folder
        )


def test_small_feed_does_not_shuffle_existing_fact_keys(spark, folder):
    existing_df = folder.replace(
        "stored", spark.range(100_000).selectExpr("string(id) AS annonce_id")
    ).rows
    updates_df = folder.replace(
        "changed",
        spark.range(99_999, 100_001, 1, 1).selectExpr("string(id) AS annonce_id"),
    ).rows
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        actions_df = updates.classify_upsert_actions(updates_df, existing_df)
        semi_join, child_node = (
            get_executed_plan(actions_df).split("BroadcastHashJoin")[1].splitlines()[:2]
        )
    assert "LeftSemi" in semi_join and "Exchange" not in child_node
    assert collect_sorted_rows(actions_df) == [
        ("100000", "inserted"),
        ("99999", "replaced"),
    ]


def create_facts_in_range(spark, start, end, price):
    key_exprs = (
        f"{'id' if key == DIM_PROPERTY.key else 0} AS {key}" for key in DIMENSION_KEYS
    )
    facts_df = spark.range(start, end).selectExpr(
        "id AS annonce_id", *key_exprs, f"{price} AS prix", "1 AS prix_m2"
    )
    return FACT.conform(facts_df)


def test_feed_too_large_to_broadcast_does_not_shuffle_unchanged_facts(
    spark, as_on_a_cluster
):
    existing_df = create_facts_in_range(spark, 0, 20_000, price=1)
    updates_df = create_facts_in_range(spark, 19_500, 20_500, price=2)
    merged_df = updates.upsert(existing_df, updates_df, FACT)
    actions_df = updates.classify_upsert_actions(updates_df, existing_df)
    for result_df in (merged_df, actions_df):
        assert (
            max(row_count for _, row_count in collect_shuffle_metrics(result_df))
            <= 1_000
        )
    assert collect_sorted_rows(merged_df.groupBy("prix").count()) == [
        (2.0, 1_000),
        (1.0, 19_500),
    ]
    assert collect_sorted_rows(actions_df.groupBy("action").count()) == [
        ("inserted", 500),
        ("replaced", 500),
    ]


def test_reading_merged_facts_shuffles_once_before_adding_dimension_attributes(
    spark, folder
):
    folder.replace(FACT.name, create_facts_in_range(spark, 0, 20_000, price=1))
    for dimension in DIMENSIONS:
        members_df = spark.range(0, 20_000 if dimension is DIM_PROPERTY else 1, 1, 1)
        members_df = members_df.selectExpr(
            *(f"id AS {column}" for column in dimension.columns)
        )
        folder.replace(dimension.name, dimension.conform(members_df))
    template_df = create_feed(spark, [{"maj_id": 0, "modifie_le": SAVED_AT}]).drop(
        "maj_id", "annonce_id", "surface"
    )
    varying_exprs = (
        "id AS maj_id",
        "if(id < 20000, string(id), md5(string(id))) AS annonce_id",
        "double(id) AS surface",
    )
    folder.replace(
        "annonces_maj",
        spark.range(19_000, 29_000).selectExpr(*varying_exprs).crossJoin(template_df),
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        result_df = warehouse_incremental_load(spark, folder.root)
        (shuffled_columns,) = [
            columns
            for columns, row_count in collect_shuffle_metrics(result_df)
            if row_count == 29_000
        ]
    assert shuffled_columns == {*FACT.columns, "action"}
    assert collect_sorted_rows(result_df.groupBy("action").count()) == [
        ("inserted", 9_000),
        ("kept", 19_000),
        ("replaced", 1_000),
    ]


def test_property_type_is_inferred_before_title_is_pruned(spark):
    feed_df = create_feed(
        spark,
        [
            {
                "maj_id": 1,
                "modifie_le": SAVED_AT,
                "titre": "Belle villa",
                "type_bien": None,
            }
        ],
    )
    assert collect_sorted_rows(
        updates.prune_update_columns(feed_df).select("titre", "type_bien")
    ) == [(None, "Villa")]
    assert collect_sorted_rows(
        updates.updates_to_listings(updates.prune_update_columns(feed_df))
    ) == collect_sorted_rows(updates.updates_to_listings(feed_df).drop("recu_le"))


def test_rejected_messages_keep_raw_values_and_first_reject_reason(spark):
    invalid_message = {
        "maj_id": 1,
        "modifie_le": SAVED_AT,
        "date_publication": "hier",
        "ville": " casa",
        "prix": -1.0,
    }
    accepted_df, rejected_df = updates.split_updates(
        create_feed(spark, [invalid_message, {"maj_id": 2, "modifie_le": SAVED_AT}])
    )
    assert collect_sorted_rows(accepted_df.select("maj_id")) == [(2,)]
    assert collect_sorted_rows(
        rejected_df.select("reject_reason", "date_publication", "ville")
    ) == [("bad_date", "hier", " casa")]


def test_extending_empty_dimension_starts_ids_at_one_and_is_idempotent(spark, folder):
    floor_by_message_id = {9: 1, 4: None, 7: 1}
    messages = [
        {"maj_id": maj_id, "modifie_le": SAVED_AT, "etage": floor}
        for maj_id, floor in floor_by_message_id.items()
    ]
    listings_df = updates.updates_to_listings(create_feed(spark, messages))
    folder.replace(DIM_PROPERTY.name, create_literal_df(spark, [], DIM_PROPERTY.schema))
    assert [
        updates.extend_dimension(folder, DIM_PROPERTY, listings_df).count
        for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_rows(
        folder.read(DIM_PROPERTY).select("bien_id", "etage")
    ) == [(1, None), (2, 1)]
