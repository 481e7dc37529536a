"""Test that retrying partially completed tasks neither duplicates nor loses data."""

import pytest
from pyspark import TaskContext

from tests.llm.support import collect_by_id
from tests.support import settings
from zellige.llm.exact_dedup import DigestIndex
from zellige.llm.repeats import find_duplicate_spans
from zellige.llm.warc import archive_pages, read_warc


@pytest.fixture
def flaky_documents(spark):
    """Yield ten copies each of 30 texts, from tasks whose first attempt fails after emitting one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost")

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        ids_df = spark.range(0, 300, numPartitions=2).mapInArrow(
            fail_first_attempt, "id bigint"
        )
        yield ids_df.selectExpr("id AS doc_id", "sha2(string(id % 30), 512) AS text")


def test_each_text_is_indexed_once_after_retry(spark, flaky_documents, tmp_path):
    result_df = DigestIndex(spark, str(tmp_path), buckets=2).add(flaky_documents)
    assert collect_by_id(result_df.filter("kept"), "group_size") == dict.fromkeys(
        range(270, 300), 10
    )
    assert spark.read.parquet(str(tmp_path / "buckets-2")).count() == 30


def test_all_duplicate_spans_are_found_after_retry(flaky_documents):
    assert collect_by_id(
        find_duplicate_spans(flaky_documents), "spans"
    ) == dict.fromkeys(range(30, 300), [(0, 128)])


def test_each_page_is_archived_once_after_retry(spark, flaky_documents, tmp_path):
    archive_pages(
        flaky_documents.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html"),
        str(tmp_path),
    )
    counts_df = (
        read_warc(spark, str(tmp_path), ["record_type"]).groupBy("record_type").count()
    )
    assert collect_by_id(counts_df, "count") == {"response": 30, "revisit": 270}
