"""Partition work into groups that fit in task memory, and shuffle fingerprints into them packed many per row."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zellige.llm.arrays import (
    iter_bounded_batches,
    split_bytes,
    flatten_to_bytes,
    get_run_offsets,
    mix64,
    mark_run_starts,
)


def compute_group_count(
    spark: SparkSession, total_size: int | None, target_size: int
) -> int:
    """Return a multiple of the shuffle partition count that keeps the average group size within `target_size`."""
    num_partitions = _get_shuffle_partitions(spark)
    return num_partitions * max(
        math.ceil((total_size or 0) / target_size / num_partitions), 1
    )


def apply_per_group(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each `group` of `df`. Groups are assigned to partitions round-robin to avoid hash skew."""
    keyed_df = df.withColumn("group", F.col("group").cast("int"))
    partitioned_df = keyed_df.repartitionById(
        _get_shuffle_partitions(df.sparkSession), "group"
    )
    return partitioned_df.groupBy("group").applyInArrow(func, schema)


def shuffle_records(
    texts: DataFrame,
    record_dtype: np.dtype,
    mapper: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]],
    num_buckets: int,
    reducer: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Map texts to fixed-width records, shuffle them into buckets, and apply `reducer` to each whole bucket.

    `mapper` yields `record_dtype` arrays with a 64-bit shuffle key per record; equal keys go to the same
    bucket. It must salt hot keys, since each bucket is held in memory.
    """

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            for records, shuffle_keys in mapper(batch):
                bucket_ids = (mix64(shuffle_keys) % np.uint64(num_buckets)).astype(
                    np.min_scalar_type(num_buckets)
                )
                order = np.argsort(bucket_ids, kind="stable")
                offsets = get_run_offsets(mark_run_starts(bucket_ids[order]))
                packed = split_bytes(
                    records.take(order).view(np.uint8), offsets * record_dtype.itemsize
                )
                yield pa.record_batch(
                    {
                        "group": bucket_ids[order[offsets[:-1]]].astype(np.int64),
                        "packed": packed,
                    }
                )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        return reducer(
            np.concatenate(
                [flatten_to_bytes(chunk)[0] for chunk in bucket["packed"].chunks]
            ).view(record_dtype)
        )

    # Shuffle keys depend on which texts share a batch, so a retried task must see them in the same order.
    sorted_texts = texts.sortWithinPartitions(texts.drop("text").columns)
    return apply_per_group(
        sorted_texts.mapInArrow(pack_records, "group bigint, packed binary"),
        reduce_bucket,
        schema,
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
