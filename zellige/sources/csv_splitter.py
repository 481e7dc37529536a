"""Find CSV record boundaries in parallel, regardless of where Spark splits the files.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether a line break ends a record. This module reads files as plain text, which is splittable. The first
scan computes each split's final quote state for both possible initial states. Chaining these transitions
identifies the splits that start inside a quoted field. The second scan assembles lines into records
within each split. Only fragments of records that cross a split boundary need to be shuffled.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A quote is special only at the start of a field; elsewhere, as in 32" TV, it is an ordinary character.
OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:(?:{OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{OPEN_QUOTED_FIELD_PATTERN}\z'


def assemble_records(text_df: DataFrame) -> DataFrame:
    """Convert a text scan to `file, split, record, begins, ends`, preserving order within each split.

    Rows with both `begins` and `ends` set are complete records; the rest are fragments. The input is scanned
    once eagerly and again when the result is evaluated. Both scans must use the same splits.
    """
    line = F.col("value")
    has_quote = line.contains('"')
    # Whether the line ends inside a quoted field, given that it starts outside (`opens`) or inside (`stays_open`) one.
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        (has_quote & line.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("opens"),
        (~has_quote | F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)).alias(
            "stays_open"
        ),
        line,
        F.expr(
            "_metadata.file_block_start + _metadata.file_block_length < _metadata.file_size AS has_next_split"
        ),
    )

    # Nested functions are serialized by value, so executors do not need this package installed.
    def group_by_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
        def slice_batches() -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                key_changed = pc.or_(
                    *(
                        pc.not_equal(batch[key][1:], batch[key][:-1])
                        for key in ("file", "split")
                    )
                )
                boundaries = [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
                yield from (
                    batch[start:stop] for start, stop in zip(boundaries, boundaries[1:])
                )

        return groupby(
            slice_batches(),
            lambda batch: (batch["file"][0].as_py(), batch["split"][0].as_py()),
        )

    def compute_quote_states(
        batch: pa.RecordBatch, starts_in_quotes: bool
    ) -> np.ndarray:
        """Return whether each line ends inside a quoted field. A line preserves, toggles or overwrites the state."""
        opens, stays_open = (
            np.append(starts_in_quotes, batch[name]) for name in ("opens", "stays_open")
        )
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        last_overwrite_index = np.maximum.accumulate(
            np.arange(len(opens)) * (opens == stays_open)
        )
        return ((opens ^ toggle_parity)[last_overwrite_index] ^ toggle_parity)[1:]

    def compute_split_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, split), split_batches in group_by_split(batches):
            states = [False, True]
            for batch in split_batches:
                states = [
                    bool(compute_quote_states(batch, state)[-1]) for state in states
                ]
            yield pa.record_batch(
                {"file": [file], "split": [split], "ends_open": [states]}
            )

    state_changes_df = lines_df.filter(
        "has_next_split AND (opens OR NOT stays_open)"
    ).drop("value")
    toggling_splits = _find_quote_toggling_splits(
        state_changes_df.mapInArrow(
            compute_split_transitions,
            "file string, split bigint, ends_open array<boolean>",
        )
    )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def build_record_batch(
            file: str,
            split: int,
            lines: pa.Array,
            end_offsets: list,
            is_continuation: bool,
            ends: bool,
        ) -> pa.RecordBatch:
            records = pc.binary_join(
                pa.ListArray.from_arrays(
                    np.append(0, end_offsets).astype(np.int32), lines
                ),
                "\n",
            )
            begins = np.arange(len(records)) >= is_continuation
            file, split, ends = (
                pa.repeat(value, len(records)) for value in (file, split, ends)
            )
            return pa.record_batch(
                {
                    "file": file,
                    "split": split,
                    "record": records,
                    "begins": begins,
                    "ends": ends,
                }
            )

        for (file, split), split_batches in group_by_split(batches):
            is_continuation = in_quotes = (
                bisect_left(toggling_splits.get(file, ()), split) % 2 == 1
            )
            line_buffer = pa.array([], pa.string())
            for batch in split_batches:
                states = compute_quote_states(batch, in_quotes)
                end_offsets, in_quotes = (
                    np.flatnonzero(~states) + len(line_buffer) + 1,
                    states[-1],
                )
                line_buffer = pa.concat_arrays(
                    [line_buffer, batch["value"].cast(pa.string())]
                )
                if len(end_offsets):
                    yield build_record_batch(
                        file,
                        split,
                        line_buffer,
                        end_offsets,
                        is_continuation,
                        ends=True,
                    )
                    line_buffer, is_continuation = line_buffer[end_offsets[-1] :], False
            if len(line_buffer):
                yield build_record_batch(
                    file,
                    split,
                    line_buffer,
                    [len(line_buffer)],
                    is_continuation,
                    ends=False,
                )

    return lines_df.mapInArrow(
        assemble_partition,
        "file string, split bigint, record string, begins boolean, ends boolean",
    )


def merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble cross-split records as `file, split, record`, assigning each to the split where it begins."""
    file_window = Window.partitionBy("file").orderBy("split", "begins")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "record")))
    return (
        fragments_df.withColumn(
            "first_split",
            F.max(F.when(F.col("begins"), F.col("split"))).over(file_window),
        )
        .groupBy("file", "first_split")
        .agg(F.array_join(sorted_fragments["record"], "\n").alias("record"))
        .withColumnRenamed("first_split", "split")
    )


def _find_quote_toggling_splits(transitions_df: DataFrame) -> dict[str, list[int]]:
    """Return each file's splits whose initial and final quote states differ. Expects at most one row per split."""
    toggling_splits = {}
    for file, split, ends_in_quotes in sorted(transitions_df.collect()):
        starts_in_quotes = len(toggling_splits.get(file, ())) % 2 == 1
        if ends_in_quotes[starts_in_quotes] != starts_in_quotes:
            toggling_splits.setdefault(file, []).append(split)
    return toggling_splits
