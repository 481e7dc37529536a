"""Small synthetic test corpora and brute-force reference implementations of the operators."""

import os
import random
import re
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from zellige.operators.columns import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "rank",
    "count",
    "digest",
    "score",
    "kept",
    "spans",
    "start",
    "key",
    "size",
    "shard",
    "ids",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def generate_text(seed, num_words):
    """Generate synthetic text that shares no long substring with text from another seed."""
    rng = random.Random(seed)
    syllables = "ba ké di lo mu na pi ro sü ta ve zo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def create_documents(spark, texts):
    """Create a DataFrame from `{doc_id: text}`, or from a sequence of texts with IDs starting at 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def create_edge_case_documents(spark):
    """Create documents with nulls, empty text, a duplicate row, an ID with two texts, and conflicting column names."""
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(0, 30)),
        (3, generate_text(1, 30)),
        (3, generate_text(1, 30)),
        (4, "a"),
        (4, "b"),
    ]
    rows += [
        (-5, generate_text(1, 30)),
        (6, " \n\t"),
        (2**62, generate_text(2, 20_000)),
    ]
    extra_schema = ", ".join(
        f"`{name}` string" for name in ["source", *CONFLICTING_COLUMNS]
    )
    padded_rows = [(*row, None, *CONFLICTING_COLUMNS) for row in rows]
    return create_literal_df(
        spark, padded_rows, f"doc_id bigint, text string, {extra_schema}"
    )


# The texts from `create_edge_case_documents`, as seen by operators that deduplicate by ID.
EDGE_CASE_TEXTS = {
    1: "",
    2: "",
    3: generate_text(1, 30),
    4: "b",
    -5: generate_text(1, 30),
    6: " \n\t",
    2**62: generate_text(2, 20_000),
}


def read_sample_column(data_dir, table, column):
    """Read a sample table column as `{id: value}`, using the first column as the ID."""
    arrow_table = pq.read_table(Path(data_dir) / f"{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def collect_by_id(df, *columns):
    """Collect `{id: value}`, or `{id: values}` for multiple columns. The first column is the ID and must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_removal_masks(texts, width=100):
    """Return a mask per document that flags each byte covered by a previously seen window."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        masks[doc_id] = mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            window = data[start : start + width]
            if window in seen:
                mask[start : start + width] = b"\1" * width
            seen.add(window)
    return masks


def build_shingles(text, shingle_size=5):
    words = WORD_PATTERN.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_components(texts, shingle_size=5, threshold_pct=80):
    """Return `{doc_id: (shingle count, minimum ID in its component)}` using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            continue
        overlap = len(left & right)
        if (
            100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
            and labels[left_id] != labels[right_id]
        ):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    }


def brute_force_link_counts(texts, shingle_size=5, threshold_pct=80):
    """Return `{doc_id: number of near duplicates}` using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    counts = dict.fromkeys(shingle_sets, 0)
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            counts[left_id] += 1
            counts[right_id] += 1
    return counts


def replace_random_words(text, num_edits, rng):
    """Replace up to `num_edits` randomly chosen words in `text` with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), min(num_edits, len(words))):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)
