"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the columns of `docs`. Null and empty texts are deduplicated into a single empty document. From the
second stage on, rows with a null `doc_id` are dropped and rows are deduplicated by `doc_id`. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zellige.llm.documents import filter_documents_by_id
from zellige.llm.exact_dedup import DigestIndex
from zellige.llm.near_duplicates import find_near_duplicate_components
from zellige.llm.queries import build_packing_plan, build_toxicity_model
from zellige.llm.repeats import remove_duplicate_spans
from zellige.sources.scratch import new_scratch_path, materialize_and_clean_up
from zellige.sources.tables import TableFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    scored_df = build_toxicity_model(spark, sf_dir).score(
        docs.select("text", F.struct("*").alias("row"))
    )
    return scored_df.filter("predicted = 0").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest ID."""
    return filter_documents_by_id(
        docs,
        DigestIndex(spark, new_scratch_path(spark, "digests")).add(docs).filter("kept"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each connected component of near duplicates."""
    return filter_documents_by_id(
        docs, find_near_duplicate_components(docs).filter("doc_id = component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans of at least 100 bytes, and drop documents that become empty."""
    deduplicated_df = remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet and deleted once the next stage has written its own.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return TableFolder(spark, sf_dir).read("documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
