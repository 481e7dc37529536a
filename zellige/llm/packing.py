"""Pack tokenised documents into fixed-length training sequences with little padding."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zellige.llm.arrays import (
    iter_bounded_batches,
    split_bytes,
    lengths_to_offsets,
    get_positions_in_runs,
    mark_run_starts,
)
from zellige.llm.byte_bpe import ByteBpe
from zellige.llm.documents import select_texts_by_id, broadcast_model, sanitize_text
from zellige.sources.scratch import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and split it into chunks of `capacity` tokens plus any remainder.

    Returns one row per chunk with `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and
    `ids` (little-endian 32-bit integers). A null or empty text yields only `eos_id`. Rows with a null id are
    dropped, duplicate ids keep the lexicographically greatest text, and other columns are ignored.
    """
    tokenizer = broadcast_model(docs.sparkSession, ByteBpe(tokenizer_path))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            encoded = tokenizer.value.encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().astype(_TOKEN_ID_DTYPE), offsets[1:], eos_id
            )
            doc_tokens = np.diff(offsets).astype(np.int64) + 1
            doc_indices = np.repeat(np.arange(len(batch)), -(-doc_tokens // capacity))
            start = get_positions_in_runs(mark_run_starts(doc_indices)) * capacity
            length = np.minimum(doc_tokens[doc_indices] - start, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": split_bytes(
                        ids.view(np.uint8),
                        lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize,
                    ),
                }
            )

    texts = select_texts_by_id(docs).withColumn("text", sanitize_text())
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, group_size: int = 4096, seed: int = 0
) -> DataFrame:
    """Assign each chunk a `sequence_id` and a contiguous `offset` within it, overwriting those columns if present.

    Chunks are partitioned by a seeded hash of `doc_id` and `start` into groups of about `group_size`, which
    avoids skew from a single source or a very long document. Each group is bin-packed with first-fit decreasing,
    breaking ties by `doc_id` and `start`. Sequence ids are unique but not consecutive.
    A chunk longer than `capacity` fails the job; empty input returns no rows.
    """
    materialized = materialize(chunks.drop("sequence_id", "offset"))
    num_groups = max(math.ceil(materialized.count() / group_size), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        packer = FirstFit(len(group), capacity)
        bin_index, offset = np.array(
            [packer.place(length) for length in group["length"].to_numpy().tolist()]
        ).T
        sequence_id = bin_index * num_groups + group["sequence_id"].to_numpy()
        packed = group.drop_columns("sequence_id").append_column(
            "sequence_id", pa.array(sequence_id)
        )
        return packed.append_column("offset", pa.array(offset))

    # The group key is also the id of the group's first sequence.
    grouped = materialized.withColumn(
        "sequence_id",
        F.pmod(F.xxhash64("doc_id", "start", F.lit(seed)), F.lit(num_groups)),
    )
    schema = StructType(
        [*materialized.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    return grouped.groupBy("sequence_id").applyInArrow(pack_group, schema)


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `ids` padded to `capacity`, `n_tokens`, and its ordered chunks as `pieces`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(
                ids,
                capacity * _TOKEN_ID_DTYPE.itemsize,
                F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
            ).alias("ids"),
            "n_tokens",
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )


class FirstFit:
    """First-fit bin packer backed by a tournament tree. Each node stores the maximum free space in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << (num_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the first bin that fits it, and return the bin index and the item's offset in that bin."""
        free_space, node = self._room, 1
        if free_space[node] < length:
            raise ValueError(
                f"no sequence of {self._capacity} tokens has room for a piece of {length}"
            )
        while node < self._first_leaf:
            node = 2 * node + (free_space[2 * node] < length)
        placement = (node - self._first_leaf, self._capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement
