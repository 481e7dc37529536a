"""Stratified shuffling of documents into shards that each preserve the corpus's source distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zellige.llm.documents import deduplicate_by_key
from zellige.operators.joins import lookup_join
from zellige.operators.ordering import add_row_numbers
from zellige.sources.scratch import materialize, materialize_and_clean_up


def assign_shards(
    docs: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Return `doc_id`, `shard` and `slot`, the document's consecutive row number within its shard.

    Each stratum is shuffled using `seed`, and the k-th of its n documents gets the fractional rank
    (k + 1/2) / n. A global sort by rank interleaves the strata proportionally, and the result is split into
    `num_shards` ranges whose sizes differ by at most one. Every shard, and every contiguous slice of one,
    therefore matches the overall distribution. Both sorts use range partitioning, so large strata cause no skew.

    Null is treated as its own stratum, and rank ties are broken by stratum. Rows with a null id are dropped,
    and duplicate ids resolve to the row with the greatest stratum value. Texts and other columns are
    not read. With fewer documents than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    doc_strata = docs.select("doc_id", F.col(stratum_col).alias("stratum"))
    return materialize_and_clean_up(
        docs.sparkSession, lambda: _interleave_strata(doc_strata, num_shards, seed)
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    stratum_col: str = "source",
    seed: int = 0,
) -> None:
    """Write the documents to a new Parquet dataset with partitions `<path>/shard=<n>`, each sorted by `slot`.

    Columns named `shard` or `slot` are replaced.
    """
    deduped_docs = deduplicate_by_key(docs.drop("shard", "slot"), content=stratum_col)
    sharded_docs = deduped_docs.join(
        assign_shards(docs, num_shards, stratum_col, seed), "doc_id"
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _interleave_strata(doc_strata: DataFrame, num_shards: int, seed: int) -> DataFrame:
    hashed = deduplicate_by_key(doc_strata, content="stratum").withColumn(
        "draw", F.xxhash64("doc_id", F.lit(seed))
    )
    shuffled = add_row_numbers(hashed, ["stratum", "draw", "doc_id"], "place", start=0)
    stratum_stats = materialize(
        shuffled.groupBy("stratum").agg(
            F.min("place").alias("first"), F.count("*").alias("size")
        )
    )
    ranked = lookup_join(
        shuffled, stratum_stats, ["stratum"], nulls_match=True, spread_by=["doc_id"]
    ).selectExpr("doc_id", "place", "(place - first + 0.5D) / size AS fraction")
    num_docs = max(shuffled.count(), 1)
    return (
        add_row_numbers(ranked, ["fraction", "place"], "position", start=0)
        .withColumn("shard", F.expr(f"position * {num_shards} DIV {num_docs}"))
        .withColumn(
            "shard_start",
            F.expr(f"(shard * {num_docs} + {num_shards - 1}) DIV {num_shards}"),
        )
        .selectExpr("doc_id", "int(shard) AS shard", "position - shard_start AS slot")
    )
