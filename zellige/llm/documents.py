"""Helpers shared by all operators for normalising and sampling document tables and broadcasting models."""

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zellige.sources.scratch import materialize


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per `key`.

    Rows with a null key are dropped. For duplicate keys, the row with the greatest `content` is kept.
    The duplicate check reads only the key column, so content is not shuffled if keys are already unique.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").count() == 0:
        return non_null_df
    struct_df = non_null_df.select(F.struct("*").alias("row"))
    dedup_window = Window.partitionBy(f"row.{key}").orderBy(
        F.desc(f"row.{content}"), F.to_json("row")
    )
    return materialize(
        struct_df.withColumn("rank", F.row_number().over(dedup_window))
        .filter("rank = 1")
        .select("row.*")
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as bigint and `text` as binary, deduplicated by id."""
    return deduplicate_by_key(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            to_utf8_bytes().alias("text"),
        )
    )


def filter_documents_by_id(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return all columns of the documents whose `doc_id` is in `selected_ids`, deduplicated by id."""
    unique_docs = deduplicate_by_key(docs)
    join_keys = selected_ids.select(F.col("doc_id").alias("chosen_id"))
    return unique_docs.join(
        join_keys, unique_docs["doc_id"] == join_keys["chosen_id"], "left_semi"
    )


def sample_by_id(docs: DataFrame, limit: int, seed: int) -> DataFrame:
    """Deterministically sample up to about `limit` documents by `doc_id`, or all if there are fewer rows.

    Rows with the same id (including null) are sampled together however many there are, so the sample
    is passed through `deduplicate_by_key`.
    """
    fraction = limit / max(docs.count(), limit)
    return deduplicate_by_key(
        docs.filter(
            F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53))
            < int(fraction * 2**53)
        )
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int = 0
) -> DataFrame:
    """Join `docs` to a seeded sample of at most `limit` labels, broadcasting it to avoid shuffling text."""
    sampled_labels = labels.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), *labels.columns
    ).limit(limit)
    return docs.join(F.broadcast(sampled_labels), "doc_id")


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model and its code once to each Python worker, which caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(model)))


class _PickledByValue(bytes):
    """Pickled bytes that unpickle to the original object. A plain broadcast pickles classes only by reference."""

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (bytes(self),)
