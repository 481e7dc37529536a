"""Cache token ids by word so that a task encodes each distinct word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zellige.llm.arrays import split_bytes

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Frequent words appear early, so a full cache stops adding entries instead of evicting.
_CAPACITY_BYTES = 24 << 20


class WordCache:
    """Caches token ids by word. `encode_words` maps a binary array of words to a `TOKEN_IDS_TYPE` array."""

    def __init__(self, encode_words: Callable[[pa.BinaryArray], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return token ids for each text delimited by `offsets`. Tokens must not cross `is_word_start` boundaries."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = split_bytes(data, bounds).dictionary_encode()
        ids_by_word = self._ids_of(encoded.dictionary).take(encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(bounds, offsets)),
            ids_by_word.values,
        )

    def _ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        is_miss = np.ones(len(words), bool)
        is_miss[input_indices[hits]] = False
        new_words = words.filter(is_miss)
        new_ids = self._encode_words(new_words)
        token_ids = scatter_lists(
            [self._ids.take(hits), new_ids],
            [input_indices[hits], np.flatnonzero(is_miss)],
        )
        if self._words.nbytes + self._ids.nbytes + new_ids.nbytes < _CAPACITY_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return token_ids


def scatter_lists(
    arrays: list[pa.ListArray], indices: list[np.ndarray]
) -> pa.ListArray:
    """Merge `arrays` into one array, placing the rows of each at its corresponding `indices`."""
    target_indices = np.concatenate(indices)
    source_indices = np.empty(len(target_indices), np.int64)
    source_indices[target_indices] = np.arange(len(target_indices))
    return pa.concat_arrays(arrays).take(source_indices)


def build_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split `ids` at `offsets` into a `TOKEN_IDS_TYPE` array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
