import hashlib

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    create_edge_case_documents,
)
from tests.support import get_executed_plan
from zellige.errors import ConfigurationError, MissingInputError
from zellige.llm.exact_dedup import DigestIndex

RESULT_COLUMNS = ("keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "the index"), buckets=3)


def test_handles_edge_case_documents(spark, index):
    assert index.add(create_edge_case_documents(spark).limit(0)).isEmpty()
    result_df = index.add(create_edge_case_documents(spark))
    singletons = {doc_id: (doc_id, 1, True) for doc_id in (4, 6, 2**62)}
    assert collect_by_id(result_df, *RESULT_COLUMNS) == {
        1: (2, 2, False),
        2: (2, 2, True),
        3: (3, 2, True),
        -5: (3, 2, False),
        **singletons,
    }
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert collect_by_id(result_df, "text_sha256") == digests


def test_incremental_dedup_uses_stored_index_and_is_idempotent(spark, index, tmp_path):
    index.add(create_documents(spark, {1: "old", 2: "old", 3: "other"}))
    reopened = DigestIndex(spark, index.path)
    batch_df = create_documents(spark, {7: "old", 8: "new", 9: "new", 10: "Old"})
    expected = {7: (2, 1, False), 8: (9, 2, False), 9: (9, 2, True), 10: (10, 1, True)}
    assert collect_by_id(reopened.add(batch_df), *RESULT_COLUMNS) == expected
    assert collect_by_id(reopened.add(batch_df), *RESULT_COLUMNS) == expected

    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("part-*.parquet")
    ]
    assert sum(map(len, digests_per_file)) == 4
    assert all(digests == sorted(digests) for digests in digests_per_file)
    with pytest.raises(ConfigurationError, match="has 3 buckets"):
        DigestIndex(spark, index.path, buckets=5).add(batch_df)


def test_bucketed_join_does_not_shuffle_index(spark, as_on_a_cluster, index):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    result_df = index.add(docs)
    assert result_df.filter("kept").count() == 2001
    assert result_df.filter("keep_id = 2997 AND group_size = 1000").count() == 1000
    with index.as_table() as table:
        plan = get_executed_plan(
            index.merged_with(
                table, docs.selectExpr("binary(text) AS digest"), "left_anti"
            )
        )
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("buckets", [3, 5])
def test_compacted_index_preserves_digests_and_joins_without_sort(
    spark, index, tmp_path, buckets
):
    def create_batch(start, end, id_offset=0):
        return spark.range(start, end).selectExpr(
            f"id + {id_offset} AS doc_id", "string(id) AS text"
        )

    index.add(create_batch(0, 60))
    index.add(create_batch(60, 100))
    compacted = index.compact_into(str(tmp_path / "compacted"), buckets)
    assert (
        len(list(tmp_path.glob(f"compacted/buckets-{buckets}/part-*.parquet")))
        == buckets
    )
    with compacted.as_table() as table:
        plan = get_executed_plan(
            compacted.merged_with(
                table,
                create_batch(0, 9).selectExpr("binary(text) AS digest"),
                "left_anti",
            )
        )
    assert plan.count("Exchange") == plan.count("Sort [") == 1

    expected = {i + 1000: i if i < 100 else i + 1000 for i in range(120)}
    assert (
        collect_by_id(compacted.add(create_batch(0, 120, id_offset=1000)), "keep_id")
        == expected
    )


def test_compaction_is_atomic_and_does_not_overwrite_existing_index(
    spark, index, tmp_path
):
    target = str(tmp_path / "compacted")
    with pytest.raises(MissingInputError):
        index.compact_into(target)
    index.add(create_documents(spark, ["a", "b"]))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("zellige.sources.files.rename", None)
        index.compact_into(target)
    assert not list(tmp_path.glob("compacted/buckets-*"))

    with index.compact_into(target).as_table() as table:
        assert spark.table(table).count() == 2
    with pytest.raises(ConfigurationError, match="already holds an index"):
        index.compact_into(target)
