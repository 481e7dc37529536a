"""Partition fixed-width text windows so that identical windows always land in the same group.

A window's *anchor* (its minimizer) is the minimum hash over its short substrings, so it depends only on
the window's bytes. Adjacent windows usually share an anchor; a run of such windows is a *segment*.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from zellige.llm.arrays import (
    flatten_to_bytes,
    concat_ranges,
    get_run_offsets,
    mix64,
    mark_run_starts,
)

# A segment covers `windows` consecutive windows from byte offset `start`, and `digest` hashes all their bytes.
# `copy` marks a duplicate of an earlier segment; `contested` marks an anchor shared with different content.
SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("digest", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("copy", "?"),
        ("contested", "?"),
    ]
)

# Number of windows per block when computing anchors, sized so that the hashes fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MAX_SEGMENTS = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def routed_segments(
    batch: pa.RecordBatch, width: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield locally compared segments and their shuffle keys for a batch of `doc_id, start, text`.

    Only one segment per anchor is keyed by that anchor; it carries this batch's `contested` flag to the
    bucket. The remaining segments are already resolved, so they are spread across buckets. This avoids
    skew when a passage appears in every document.
    """
    for segments in _extract_segments(batch, width, anchor_bytes):
        segments = compare_segments(segments)
        originals = segments[~segments["copy"]]
        duplicates = _merge_adjacent_duplicates(segments[segments["copy"]])
        shuffle_keys = np.where(
            mark_run_starts(originals["anchor"]),
            originals["anchor"],
            originals["digest"],
        )
        duplicate_keys = mix64(duplicates["doc_id"]) + duplicates["start"].astype(
            np.uint64
        )
        yield np.concatenate([originals, duplicates]), np.concatenate(
            [shuffle_keys, duplicate_keys]
        )


def compare_segments(segments: np.ndarray) -> np.ndarray:
    """Sort segments by anchor and set their `copy` and `contested` flags. The input must exclude known duplicates."""
    segments = segments[
        np.lexsort(
            [segments[field] for field in ("start", "doc_id", "digest", "anchor")]
        )
    ]
    is_new_anchor = mark_run_starts(segments["anchor"])
    is_new_content = is_new_anchor | mark_run_starts(segments["digest"])
    group_ids = np.cumsum(is_new_anchor) - 1
    contested = np.zeros(len(segments), bool)
    contested[group_ids[segments["contested"] | (is_new_content & ~is_new_anchor)]] = (
        True
    )
    segments["copy"] = ~is_new_content
    segments["contested"] = contested[group_ids]
    return segments


def _extract_segments(
    batch: pa.RecordBatch, width: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    data, offsets = flatten_to_bytes(batch["text"])
    raw = data.tobytes()
    doc_ids = batch["doc_id"].to_numpy()
    base_offsets = batch["start"].to_numpy()
    text_starts = offsets[:-1]
    window_limits = offsets[1:] - width + 1
    pending = []
    for block_start in range(0, len(data) - width + 1, _BLOCK_SIZE):
        hashes = _hash_substrings(
            data[block_start : block_start + _BLOCK_SIZE + width - 1], anchor_bytes
        )
        anchor_positions = _sliding_argmin(hashes, width - anchor_bytes + 1)
        run_offsets = get_run_offsets(mark_run_starts(anchor_positions)) + block_start

        # Clip each run to text boundaries.
        first_text = np.searchsorted(window_limits, run_offsets[:-1], "right")
        end_text = np.searchsorted(text_starts, run_offsets[1:])
        counts = np.maximum(end_text - first_text, 0)
        run_idx, text_idx = np.repeat(np.arange(len(counts)), counts), concat_ranges(
            first_text, counts
        )
        start, stop = np.maximum(
            run_offsets[run_idx], text_starts[text_idx]
        ), np.minimum(run_offsets[run_idx + 1], window_limits[text_idx])
        start, stop, text_idx = (
            column[start < stop] for column in (start, stop, text_idx)
        )

        segments = np.zeros(len(start), SEGMENT_DTYPE)
        segments["anchor"] = hashes[anchor_positions[start - block_start]]
        bounds = zip(start.tolist(), (stop + width - 1).tolist())
        segments["digest"] = np.array(
            [xxhash.xxh3_64_intdigest(raw[begin:end]) for begin, end in bounds],
            np.uint64,
        )
        segments["doc_id"] = doc_ids[text_idx]
        segments["start"] = start - text_starts[text_idx] + base_offsets[text_idx]
        segments["windows"] = stop - start
        pending.append(segments)
        if sum(map(len, pending)) > _MAX_SEGMENTS:
            yield np.concatenate(pending)
            pending = []
    if pending:
        yield np.concatenate(pending)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes, doubling the hashed span from an initial eight bytes."""
    hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=1))
    span = 8
    while span < length:
        step = min(span, length - span)
        left = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (left ^ (left >> np.uint64(29))) + hashes[step:]
        span = span + step
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum hash in each sliding window, comparing only the upper bits."""
    packed = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        packed = np.minimum(packed[:-step], packed[step:])
        span = span + step
    return (packed & _POSITION_MASK).view(np.int64)


def _merge_adjacent_duplicates(duplicates: np.ndarray) -> np.ndarray:
    """Merge adjacent duplicate segments within a document and clear their hashes, which are no longer needed."""
    duplicates = duplicates[np.lexsort([duplicates["start"], duplicates["doc_id"]])]
    ends = duplicates["start"] + duplicates["windows"]
    offsets = get_run_offsets(
        mark_run_starts(duplicates["doc_id"])
        | (duplicates["start"] != np.roll(ends, 1))
    )
    merged = duplicates[offsets[:-1]]
    merged["windows"] = ends[offsets[1:] - 1] - merged["start"]
    merged["anchor"] = merged["digest"] = 0
    return merged
