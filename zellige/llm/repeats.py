"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A corpus-wide suffix array does not fit in memory, and arbitrary sharding misses cross-shard duplicates.
Windows of `min_bytes` are therefore partitioned by a content-defined anchor (see `anchors`), so all
occurrences of a window land in the same shard. Fingerprints are shuffled before the text, to prune segments
with a unique anchor and to deduplicate identical segments by 128-bit hash, keeping the earliest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zellige.llm.anchors import SEGMENT_DTYPE, compare_segments, routed_segments
from zellige.llm.arrays import (
    iter_bounded_batches,
    flatten_to_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_run_offsets,
    mark_run_starts,
)
from zellige.llm.documents import select_texts_by_id, deduplicate_by_key, to_utf8_bytes
from zellige.llm.exchange import apply_per_group, shuffle_records, compute_group_count
from zellige.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from zellige.operators.joins import lookup_join
from zellige.sources.scratch import materialize, materialize_and_clean_up

_TEXT_BYTES_PER_BUCKET = 8 << 20
_SEPARATOR = 1


def find_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 1 << 20,
    crowded_segments: int = 2048,
) -> DataFrame:
    """Return `doc_id` and `spans`, the maximal byte ranges [start, end) to remove, for documents that have any.

    A byte is a duplicate if it is in a substring of `min_bytes` that also starts earlier: in a document with a
    smaller id, or earlier in the same one, possibly overlapping. Matches never cross document boundaries.

    Each suffix array covers about `shard_bytes`. An anchor with more than `crowded_segments` segments would skew
    its shard, so its windows are repartitioned by a hash of the full window. Neither setting changes the result.

    Texts are UTF-8 and may have any length; null is treated as empty. Rows with a null id are dropped,
    duplicate ids resolve to the row with the greatest text, and other columns are ignored.
    """
    if not 8 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must lie between 8 and 10,000")

    def compute_spans() -> DataFrame:
        runs = _find_duplicate_windows(
            select_texts_by_id(docs), min_bytes, shard_bytes, crowded_segments
        )
        return _merge_spans(runs, min_bytes)

    return materialize_and_clean_up(docs.sparkSession, compute_spans)


def split_duplicate_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, `spans` (see `find_duplicate_spans`) and remaining bytes (`kept`)."""
    texts = select_texts_by_id(docs)
    spans = F.coalesce("spans", F.array())
    return texts.join(find_duplicate_spans(texts, min_bytes), "doc_id", "left").select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        F.coalesce(
            _remove_spans(F.col("text"), F.col("spans"), whole_characters=False), "text"
        ).alias("kept"),
    )


def remove_duplicate_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`, preserving all other columns.

    A character partly covered by a span is removed entirely. Fully duplicated documents are dropped. Documents
    without spans are returned unchanged, even if their text is null or empty.
    """
    packed = deduplicate_by_key(docs).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.struct("*").alias("row")
    )
    deduped_text = _remove_spans(
        to_utf8_bytes("row.text"), F.col("spans"), whole_characters=True
    ).cast("string")
    is_full_duplicate = F.exists(
        "spans", lambda span: span["end"] - span["start"] == F.octet_length("row.text")
    )
    return (
        packed.join(find_duplicate_spans(docs, min_bytes), "doc_id", "left")
        .filter(~is_full_duplicate.eqNullSafe(True))
        .select(
            F.col("row")
            .withField("text", F.coalesce(deduped_text, "row.text"))
            .alias("row")
        )
        .select("row.*")
    )


def _find_duplicate_windows(
    texts: DataFrame, width: int, shard_bytes: int, crowded_segments: int
) -> DataFrame:
    """Return `doc_id, start, windows` for each run of consecutive windows that also occur earlier."""
    marked = _mark_segments(
        texts.withColumn("start", F.lit(0)),
        width,
        anchor_bytes=min(max(width // 3, 8), 32),
    )
    candidates = marked.filter("NOT copy")
    hot_anchors = (
        candidates.groupBy("anchor")
        .agg((F.count("*") > crowded_segments).alias("crowded"))
        .filter("crowded")
    )
    segment_refs = lookup_join(
        candidates, materialize(hot_anchors), ["anchor"], spread_by=["doc_id", "start"]
    )
    segments = materialize(
        _fetch_segments(texts, segment_refs.fillna({"crowded": False}), width)
    )

    total_bytes = candidates.agg(F.sum(F.col("windows") + width)).first()[0]
    shard_id = F.pmod(
        "anchor",
        F.lit(compute_group_count(texts.sparkSession, total_bytes, shard_bytes)),
    )
    shards = segments.filter("NOT crowded").withColumn("group", shard_id)
    matches = apply_per_group(
        shards,
        lambda rows: _search_shard(rows, width),
        "doc_id bigint, start int, windows int",
    )
    resegmented = _mark_segments(segments.filter("crowded"), width, anchor_bytes=width)
    return matches.union(
        marked.union(resegmented).filter("copy").select(matches.columns)
    )


def _mark_segments(chunks: DataFrame, width: int, anchor_bytes: int) -> DataFrame:
    """Split `doc_id, start, text` rows into segments, returning exact copies (`copy`) and those sharing an anchor.

    No other segment can contain a duplicate window.
    """

    def compare_bucket(segments: np.ndarray) -> pa.Table:
        compared = compare_segments(segments[~segments["copy"]])
        marked = np.concatenate(
            [
                segments[segments["copy"]],
                compared[compared["copy"] | compared["contested"]],
            ]
        )
        columns = {
            field: np.ascontiguousarray(marked[field])
            for field in ("doc_id", "start", "windows", "copy")
        }
        return pa.table(
            {
                **columns,
                "anchor": np.where(marked["copy"], 0, marked["anchor"].view(np.int64)),
            }
        )

    total_bytes = chunks.agg(F.sum(F.length("text"))).first()[0]
    # Use smaller buckets when the anchor is the whole window, because every byte then starts a segment.
    bytes_per_bucket = _TEXT_BYTES_PER_BUCKET // (16 if anchor_bytes == width else 1)
    return materialize(
        shuffle_records(
            chunks.select("doc_id", "start", "text"),
            SEGMENT_DTYPE,
            partial(routed_segments, width=width, anchor_bytes=anchor_bytes),
            compute_group_count(chunks.sparkSession, total_bytes, bytes_per_bucket),
            compare_bucket,
            "doc_id bigint, start int, windows int, copy boolean, anchor bigint",
        )
    )


def _fetch_segments(texts: DataFrame, segment_refs: DataFrame, width: int) -> DataFrame:
    """Return `doc_id, start, anchor, crowded` for each segment in `segment_refs`, with its bytes as `text`."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            data, offsets = flatten_to_bytes(batch["text"])
            doc_indices = np.repeat(
                np.arange(len(batch)), batch["wanted"].value_lengths()
            )
            start, windows, anchor, crowded = batch["wanted"].flatten().flatten()
            buffer_starts, buffer = (
                offsets[doc_indices] + start.to_numpy(),
                data.tobytes(),
            )
            bounds = zip(
                buffer_starts.tolist(),
                (buffer_starts + windows.to_numpy() + width - 1).tolist(),
            )
            text = pa.array([buffer[begin:end] for begin, end in bounds], pa.binary())
            key_cols = {"doc_id": batch["doc_id"].take(doc_indices), "start": start}
            yield pa.record_batch(
                {**key_cols, "anchor": anchor, "crowded": crowded, "text": text}
            )

    segment = F.struct("start", "windows", "anchor", "crowded")
    refs_by_doc = segment_refs.groupBy("doc_id").agg(
        F.collect_list(segment).alias("wanted")
    )
    schema = "doc_id bigint, start int, anchor bigint, crowded boolean, text binary"
    return texts.join(refs_by_doc, "doc_id").mapInArrow(extract_segments, schema)


def _search_shard(segments: pa.Table, width: int) -> pa.Table:
    """Return the runs of duplicate windows in a shard's segments, excluding each window's first occurrence."""
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = flatten_to_bytes(segments["text"].combine_chunks())
    text = np.append(
        np.insert(data.astype(np.uint16) + _SEPARATOR + 1, offsets[1:], _SEPARATOR),
        np.uint16(0),
    )
    suffixes = build_suffix_array(text)
    lcp = compute_permuted_lcp(text, suffixes, barrier=_SEPARATOR)[suffixes]

    # Equal windows are adjacent in the suffix array, and the lowest position in `text` is the first occurrence.
    group_offsets = get_run_offsets(lcp < width)
    earliest = np.repeat(
        np.minimum.reduceat(suffixes, group_offsets[:-1]), np.diff(group_offsets)
    )
    duplicate_positions = np.sort(suffixes[suffixes != earliest])
    run_offsets = get_run_offsets(
        mark_run_starts(duplicate_positions - np.arange(len(duplicate_positions)))
    )
    run_starts = duplicate_positions[run_offsets[:-1]]
    segment_offsets = lengths_to_offsets(np.diff(offsets) + 1)
    segment_idx = offsets_to_parent_indices(segment_offsets)[run_starts]
    return pa.table(
        {
            "doc_id": segments["doc_id"].take(segment_idx),
            "start": (
                segments["start"].to_numpy()[segment_idx]
                + run_starts
                - segment_offsets[segment_idx]
            ).astype(np.int32),
            "windows": np.diff(run_offsets).astype(np.int32),
        }
    )


def _merge_spans(runs: DataFrame, width: int) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.select(
            "doc_id",
            "start",
            (F.col("start") + F.col("windows") + width - 1).alias("end"),
        )
        .withColumn("after_gap", F.col("start") > max_previous_end)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of `text` outside `spans`. Null `spans` yields null, and that text never leaves the JVM."""

    def remove_ranges(data: bytes, starts: list[int], ends: list[int]) -> bytes:
        parts = [
            data[begin:end] for begin, end in zip([0, *ends], [*starts, len(data)])
        ]
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @F.arrow_udf("binary")
    def remove_ranges_udf(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        rows = zip(texts, starts.tolist(), ends.tolist())
        return pa.array(
            [
                remove_ranges(data.as_py(), *bounds) if data.is_valid else None
                for data, *bounds in rows
            ],
            pa.binary(),
        )

    return remove_ranges_udf(
        F.when(spans.isNotNull(), text), spans["start"], spans["end"]
    )
