"""Tokenize a batch of texts into integer word ids."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zellige.llm.arrays import (
    split_bytes,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text `i` consists of `ids[offsets[i]:offsets[i + 1]]`, indices into `vocabulary`."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `size`-word n-gram within a text, and the n-gram offsets per text."""
        ngram_counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], ngram_counts), lengths_to_offsets(
            ngram_counts
        )

    def window_ids(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return ids below 2**31 for the `size`-word n-grams at `starts`, equal exactly when the n-grams are."""
        ngram_ids = self.ids[starts].astype(np.int64)
        for offset in range(1, size):
            pairs = pa.array(ngram_ids << 32 | self.ids[starts + offset])
            ngram_ids = pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
        return ngram_ids


def split_words(
    texts: pa.Array, translation_table: bytes | None = None
) -> TokenizedTexts:
    """Split texts on ASCII whitespace, first mapping each byte through `translation_table` if given."""
    data, offsets = flatten_to_bytes(texts)
    if translation_table:
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    tokens = pc.ascii_split_whitespace(split_bytes(data, offsets, pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    return TokenizedTexts(
        encoded.dictionary,
        ids[is_word],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
