from collections import Counter

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, create_edge_case_documents
from zellige.llm.sharding import assign_shards, write_shards

SKEWED_SOURCE_EXPR = "CASE WHEN id < 1500 THEN 'hot' WHEN id < 1700 THEN NULL ELSE string(id % 4) END AS source"


def test_shards_are_balanced_and_stratified_by_source(spark, as_on_a_cluster):
    docs_df = spark.range(3003).selectExpr("id AS doc_id", SKEWED_SOURCE_EXPR)
    assignments = collect_by_id(assign_shards(docs_df, 10), "shard", "slot")
    sources = collect_by_id(docs_df, "source")
    shard_sizes = Counter(shard for shard, _ in assignments.values())
    assert set(shard_sizes.values()) == {300, 301}
    assert set(assignments.values()) == {
        (shard, slot) for shard in range(10) for slot in range(shard_sizes[shard])
    }
    shard_source_counts = Counter(
        (shard, sources[doc_id]) for doc_id, (shard, _) in assignments.items()
    )
    for source, total in Counter(sources.values()).items():
        assert all(
            abs(shard_source_counts[shard, source] - total / 10) <= 2
            for shard in range(10)
        )


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    docs_df = spark.range(2000).selectExpr("id AS doc_id", SKEWED_SOURCE_EXPR)
    assignments = collect_by_id(assign_shards(docs_df, 4), "shard", "slot")
    assert (
        collect_by_id(assign_shards(docs_df.repartition(7), 4), "shard", "slot")
        == assignments
    )
    assert (
        collect_by_id(assign_shards(docs_df, 4, seed=1), "shard", "slot") != assignments
    )
    assert {assignments[doc_id][0] for doc_id in range(50)} == {0, 1, 2, 3}


def test_edge_case_documents_are_written_exactly_once(spark, tmp_path):
    assert assign_shards(create_edge_case_documents(spark).limit(0), 40).isEmpty()
    write_shards(create_edge_case_documents(spark), str(tmp_path / "shards"), 40)
    assignments = collect_by_id(
        spark.read.parquet(str(tmp_path / "shards")), "shard", "slot"
    )
    assert assignments.keys() == EDGE_CASE_TEXTS.keys()
    assert len({shard for shard, _ in assignments.values()}) == len(assignments)
    assert {slot for _, slot in assignments.values()} == {0}
