"""Distributed SentencePiece encoding that splits long documents across tasks.

Documents are split into chunks at fixed offsets, even mid-word. Each chunk yields a transfer matrix: the
score of the best path from each state at its start boundary to each state at its end boundary (see
`piece_lattice`). Max-plus matrix products are associative, so they are computed per block of chunks and then
per document, and the best states are propagated back down. Once its boundary states are known, each chunk is
backtraced independently. A single-chunk document has no boundaries and is backtraced in the task that reads it.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zellige.llm.arrays import iter_bounded_batches, map_in_slices
from zellige.llm.documents import select_texts_by_id, broadcast_model, sanitize_text
from zellige.llm.piece_lattice import PieceModel, max_plus
from zellige.sources.scratch import materialize

_DECODED_IDS_PER_STEP = 1 << 20


def encode_documents(
    docs: DataFrame, model_path: str, chunk_chars: int = 32_768, block_chunks: int = 256
) -> DataFrame:
    """Encode each document with the model at `model_path`, returning `doc_id` and its token `ids`.

    The ids match the `sentencepiece` library regardless of `chunk_chars` and `block_chunks`, except that
    a unigram model may break ties differently between segmentations with exactly equal scores.

    A null or empty text yields no ids. Rows with a null `doc_id` are dropped, rows with the same `doc_id` are
    deduplicated to the lexicographically greatest text, and other columns are ignored.
    """
    model = broadcast_model(docs.sparkSession, PieceModel.load(model_path))
    if chunk_chars < 2 * model.value.longest_piece:
        raise ValueError("a chunk must be at least twice as long as the longest piece")

    @F.arrow_udf("array<int>")
    def encode(normalized: pa.Array) -> pa.Array:
        return map_in_slices(model.value.encode, normalized)

    @F.arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return map_in_slices(
            lambda batch: pa.array(
                map(model.value.normalize, batch.tolist()), pa.string()
            ),
            texts,
        )

    texts = select_texts_by_id(docs).withColumn("text", sanitize_text())
    is_long = F.octet_length("text") > chunk_chars
    chunks = _with_transfer_matrices(
        _split_into_chunks(texts.filter(is_long), model, chunk_chars), model
    )
    # Encode each chunk from the end of the piece spanning its start boundary to the end of the one spanning its end.
    start = F.expr("entry_aheads[entry]")
    end = F.length("text") + F.expr("exit_aheads[exit]")
    encoded_chunks = chunks.join(
        _find_best_states(chunks, block_chunks), ["doc_id", "chunk"]
    ).select(
        "doc_id",
        "chunk",
        encode(F.concat("text", "after").substr(start + 1, end - start)).alias("ids"),
    )
    sorted_chunks = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    encoded_long_docs = encoded_chunks.groupBy("doc_id").agg(
        F.flatten(sorted_chunks["ids"]).alias("ids")
    )
    return (
        texts.filter(~is_long)
        .select("doc_id", encode(normalize("text")).alias("ids"))
        .union(encoded_long_docs)
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into a `text` column, overwriting it if present.

    The result is the model-normalised text, with the U+2581 whitespace marker decoded as a space. Null or
    empty ids yield an empty string, invalid UTF-8 bytes become U+FFFD, and an out-of-vocabulary id fails
    the job. Each row is decoded independently.
    """
    model = broadcast_model(encoded.sparkSession, PieceModel.load(model_path))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        step = max(len(ids) * _DECODED_IDS_PER_STEP // max(len(ids.values), 1), 1)
        return pa.concat_arrays(
            [
                model.value.decode(ids.slice(start, step))
                for start in range(0, len(ids) + 1, step)
            ]
        )

    return encoded.withColumn("text", F.make_valid_utf8(decode("ids").cast("string")))


def find_best_path(
    matrices: Sequence[np.ndarray], start_state: int, end_state: int
) -> list[int]:
    """Return the boundary states on the Viterbi path through `matrices` from `start_state` to `end_state`."""
    forward_scores = [matrices[0][[start_state]]]
    for matrix in matrices[1:-1]:
        forward_scores.append(max_plus(forward_scores[-1], matrix))
    states = [end_state]
    for scores, matrix in reversed(list(zip(forward_scores, matrices[1:]))):
        states.append(int(np.argmax(scores[0] + matrix[:, states[-1]])))
    return [start_state, *reversed(states)]


def _split_into_chunks(
    texts: DataFrame, model: Broadcast, chunk_chars: int
) -> DataFrame:
    """Normalise and chunk texts, adding `before` and `after` context up to the length of the longest piece."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context_chars = model.value.longest_piece
        for batch in iter_bounded_batches(batches):
            rows = [
                {
                    "doc_id": doc_id,
                    "chunk": start // chunk_chars,
                    "before": text[max(start - context_chars, 0) : start],
                    "text": text[start : start + chunk_chars],
                    "after": text[
                        start + chunk_chars : start + chunk_chars + context_chars
                    ],
                }
                for doc_id, text in zip(
                    batch["doc_id"].tolist(),
                    map(model.value.normalize, batch["text"].tolist()),
                )
                for start in range(0, max(len(text), 1), chunk_chars)
            ]
            yield pa.RecordBatch.from_pylist(rows)

    schema = "doc_id bigint, chunk bigint, before string, text string, after string"
    return texts.mapInArrow(split_batches, schema).repartition("doc_id", "chunk")


def _with_transfer_matrices(chunks: DataFrame, model: Broadcast) -> DataFrame:
    """Add each chunk's transfer `matrix` and, for each boundary state, how far its piece extends past the boundary."""
    result_type = pa.struct(
        {
            "matrix": pa.list_(pa.list_(pa.float64())),
            "entry_aheads": pa.list_(pa.int32()),
            "exit_aheads": pa.list_(pa.int32()),
        }
    )

    def compute_transfer(before: str, text: str, after: str) -> tuple[list, list, list]:
        entry_states = model.value.borders(before, text)
        exit_states = model.value.borders(text, after)
        matrix = model.value.transfer(text, entry_states, exit_states)
        return (
            matrix.tolist(),
            [state.ahead for state in entry_states],
            [state.ahead for state in exit_states],
        )

    @F.arrow_udf(
        "matrix array<array<double>>, entry_aheads array<int>, exit_aheads array<int>"
    )
    def transfer_udf(before: pa.Array, text: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_transfer(*(value.as_py() for value in row))
                for row in zip(before, text, after)
            ],
            result_type,
        )

    with_transfer = chunks.withColumn(
        "transfer", transfer_udf("before", "text", "after")
    )
    return materialize(
        with_transfer.select("doc_id", "chunk", "text", "after", "transfer.*")
    )


def _find_best_states(chunks: DataFrame, block_chunks: int) -> DataFrame:
    """Return `doc_id, chunk, entry, exit`: each chunk's entry and exit states on its document's best path."""

    @F.arrow_udf("array<array<double>>")
    def multiply_matrices(matrices: pa.Array) -> pa.Array:
        products = [
            reduce(max_plus, map(np.array, row.as_py())).tolist() for row in matrices
        ]
        return pa.array(products, pa.list_(pa.list_(pa.float64())))

    @F.arrow_udf("array<int>")
    def find_paths(
        matrices: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        rows = zip(matrices, entry_states.tolist(), exit_states.tolist())
        paths = [
            find_best_path(list(map(np.array, row.as_py())), start, end)
            for row, start, end in rows
        ]
        return pa.array(paths, pa.list_(pa.int32()))

    def collect_matrices(df: DataFrame, order_col: str, *keys: str) -> DataFrame:
        sorted_matrices = F.array_sort(F.collect_list(F.struct(order_col, "matrix")))
        return df.groupBy(*keys).agg(sorted_matrices["matrix"].alias("matrices"))

    def propagate_states(groups: DataFrame, *keys: str) -> DataFrame:
        transitions = "transform(slice(states, 2, size(states)), (exit, place) -> struct(place, states[place], exit))"
        with_path = groups.select(
            *keys, find_paths("matrices", "entry", "exit").alias("states")
        )
        return with_path.selectExpr(
            *keys, f"inline({transitions}) AS (place, entry, exit)"
        )

    with_block_id = chunks.withColumn("block", F.expr(f"chunk DIV {block_chunks}"))
    blocks = materialize(collect_matrices(with_block_id, "chunk", "doc_id", "block"))
    documents = collect_matrices(
        blocks.withColumn("matrix", multiply_matrices("matrices")), "block", "doc_id"
    )
    block_states = propagate_states(
        documents.withColumns({"entry": F.lit(0), "exit": F.lit(0)}), "doc_id"
    )
    blocks_with_states = blocks.join(
        block_states.withColumnRenamed("place", "block"), ["doc_id", "block"]
    )
    chunk_states = propagate_states(blocks_with_states, "doc_id", "block")
    return chunk_states.selectExpr(
        "doc_id", f"block * {block_chunks} + place AS chunk", "entry", "exit"
    )
