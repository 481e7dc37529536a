"""Shingle sets, parity sketches, and a task-local similarity join over those sketches.

A sketch is an array of 64-bit blocks. Each shingle is XORed into one block: it flips one of 16 parity bits,
and its hash goes into the other 48, which distinguish blocks whose parity bits collide. Shingles common to two
sets cancel out, so both the Hamming distance of the parity bits and the number of differing blocks are
at most the size of the sets' symmetric difference.

Candidates are found by prefix filtering. If linked (near-duplicate) sets differ in at most d shingles, then by the
pigeonhole principle their first shared block value is among the first d + 1 of each, under any fixed ordering.
Values are ordered rarest first.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from zellige.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_positions_in_runs,
    concat_ranges,
    mix64,
    mark_run_starts,
    sum_segments,
)
from zellige.llm.words import TokenizedTexts, split_words

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Takes a text index and an array of candidate indices, and returns a mask of the pairs to compare.
PairFilter = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Sets:
    """A ragged array of sets. Set `i` is `values[offsets[i]:offsets[i + 1]]`, sorted and deduplicated."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, offsets: np.ndarray) -> "Sets":
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            values[start:end].sort()
        is_first = mark_run_starts(values, offsets_to_parent_indices(offsets))
        return cls(values[is_first], lengths_to_offsets(is_first)[offsets])

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Sketches:
    """Sketch `i` is `blocks[offsets[i]:offsets[i + 1]]`, built from set `owner[i]` for size band `band[i]`.

    Its near duplicates in that band differ from it by at most `tolerance[i]` shingles.
    """

    owner: np.ndarray
    band: np.ndarray
    tolerance: np.ndarray
    blocks: np.ndarray
    offsets: np.ndarray

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-empty block's key (a hash of its band, position and value) and its sketch index.

        Empty blocks are skipped because they would match everywhere. In the rare case that a sketch has too few
        non-empty blocks, it gets one extra key representing all its empty blocks.
        """
        is_nonempty = self.blocks != 0
        block_indices = np.flatnonzero(is_nonempty)
        counts = sum_segments(is_nonempty, self.offsets)
        sketch_ids = np.repeat(np.arange(len(counts)), counts)
        keys = self.blocks[block_indices] ^ mix64(
            (block_indices - self.offsets[sketch_ids] + 1) << 6 | self.band[sketch_ids]
        )
        sparse_ids = np.flatnonzero(counts <= self.tolerance)
        return np.concatenate([keys, mix64(self.band[sparse_ids])]), np.concatenate(
            [sketch_ids, sparse_ids]
        )

    def distances(
        self, sketch_id: int, other_ids: np.ndarray, parities: np.ndarray
    ) -> np.ndarray:
        """Return Hamming distances from one sketch to others in its band. `parities` packs four blocks per uint64."""
        query = parities[
            self.offsets[sketch_id] // 4 : self.offsets[sketch_id + 1] // 4
        ]
        candidates = np.lib.stride_tricks.sliding_window_view(parities, len(query))[
            self.offsets[other_ids] // 4
        ]
        return np.bitwise_count(candidates ^ query).sum(axis=1, dtype=np.int64)


@dataclass(frozen=True)
class Similarity:
    """Links texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent` / 100.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than `shingle_words` forms
    a single shingle. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 60 <= self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent must lie between 60 and 100"
            )

    def words(self, texts: pa.Array) -> TokenizedTexts:
        """Split `texts` into words, padding short texts to one shingle with a sentinel that cannot occur as a word."""
        words = split_words(texts, _LOWERCASE_TABLE)
        pad_counts = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        ids = np.insert(
            words.ids, np.repeat(words.offsets[1:], pad_counts), len(words.vocabulary)
        )
        return TokenizedTexts(
            pa.concat_arrays([words.vocabulary, pa.array([" "])]),
            ids,
            lengths_to_offsets(words.counts + pad_counts),
        )

    def hashed_sets(self, words: TokenizedTexts) -> Sets:
        """Return shingle sets as 64-bit hashes that are consistent across tasks."""
        vocab_bytes = words.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[words.ids]
        hashes = word_hashes
        for shift in range(1, self.shingle_words):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[shift:]
        starts, offsets = words.windows(self.shingle_words)
        return Sets.of(mix64(hashes[starts]), offsets)

    def exact_sets(self, words: TokenizedTexts) -> Sets:
        """Return shingle sets as collision-free ids that are only comparable within this batch of `words`."""
        starts, offsets = words.windows(self.shingle_words)
        return Sets.of(words.window_ids(starts, self.shingle_words), offsets)

    def allows(
        self, difference: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def sketch(self, sets: Sets) -> Sketches:
        """Sketch each set for every band that could contain the smaller set of a link. Band b ends at size 2**b."""
        sizes = sets.sizes
        max_band = _get_size_band(sizes)
        min_band = _get_size_band(-(-sizes * self.percent // 100))
        band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        set_ids = np.repeat(np.arange(len(sizes)), band_counts)
        bands = concat_ranges(min_band, band_counts)
        max_match_size = np.where(
            bands == max_band[set_ids], sizes[set_ids] * 100 // self.percent, 1 << bands
        )
        tolerance = (
            (sizes[set_ids] + max_match_size)
            * (100 - self.percent)
            // (100 + self.percent)
        )

        lengths = np.array([self._block_count(band) for band in range(32)])[bands]
        offsets = lengths_to_offsets(lengths)
        hashes = sets.values[concat_ranges(sets.offsets[set_ids], sizes[set_ids])]
        block_indices = (hashes >> np.uint64(32)).view(np.int64) * np.repeat(
            lengths, sizes[set_ids]
        ) >> 32
        xor_masks = hashes << np.uint64(16) | np.uint64(1) << (hashes & np.uint64(15))
        blocks = np.zeros(offsets[-1], np.uint64)
        np.bitwise_xor.at(
            blocks, block_indices + np.repeat(offsets[:-1], sizes[set_ids]), xor_masks
        )
        return Sketches(set_ids, bands, tolerance, blocks, offsets)

    def connect(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each text's component, where links or equal `labels` connect texts.

        Sketches that share a key are filtered by Hamming distance, and the remaining candidates are verified
        against the exact shingle sets. Pairs that are already connected are skipped.
        """
        words, labels = self.words(texts), labels.copy()
        shingle_sets = self.exact_sets(words)
        sizes = shingle_sets.sizes
        for text_index, candidates in self._near(
            words, sizes, lambda i, others: labels[others] != labels[i]
        ):
            for candidate in candidates.tolist():
                if labels[candidate] == labels[text_index]:
                    continue
                difference = len(
                    np.setxor1d(
                        shingle_sets[text_index],
                        shingle_sets[candidate],
                        assume_unique=True,
                    )
                )
                if self.allows(difference, sizes[text_index] + sizes[candidate]):
                    low, high = sorted(labels[[text_index, candidate]])
                    labels[labels == high] = low
        return labels

    def count_links(
        self, texts: pa.Array, weights: np.ndarray, pair_filter: PairFilter
    ) -> np.ndarray:
        """Sum the `weights` of each text's near duplicates, considering only pairs accepted by `pair_filter`."""
        words = self.words(texts)
        shingle_sets = self.exact_sets(words)
        sizes = shingle_sets.sizes
        totals = np.zeros(len(texts), np.int64)
        in_query = np.zeros(shingle_sets.values.max(initial=0) + 1, bool)
        for text_index, candidates in self._near(words, sizes, pair_filter):
            in_query[shingle_sets[text_index]] = True
            candidate_shingles = shingle_sets.values[
                concat_ranges(shingle_sets.offsets[candidates], sizes[candidates])
            ]
            intersection_sizes = sum_segments(
                in_query[candidate_shingles], lengths_to_offsets(sizes[candidates])
            )
            in_query[shingle_sets[text_index]] = False
            total_sizes = sizes[text_index] + sizes[candidates]
            matches = candidates[
                self.allows(total_sizes - 2 * intersection_sizes, total_sizes)
            ]
            totals[text_index] += weights[matches].sum()
            totals[matches] += weights[text_index]
        return totals

    def _near(
        self, words: TokenizedTexts, sizes: np.ndarray, pair_filter: PairFilter
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield text indices with earlier candidates that share a key and pass `pair_filter` and the Hamming filter.

        Every linked pair accepted by `pair_filter` is yielded exactly once, in the band of its smaller set.
        """
        sketches = self.sketch(self.hashed_sets(words))
        bands = _get_size_band(sizes)
        parities = sketches.blocks.astype(np.uint16).view(np.uint64)
        postings, ranks = _build_prefix_index(sketches)
        probes = np.flatnonzero(ranks)
        probes = probes[np.argsort(postings[probes], kind="stable")]
        for positions in np.split(
            probes, np.flatnonzero(mark_run_starts(postings[probes]))
        )[1:]:
            sketch_id = postings[positions[0]]
            text_index = sketches.owner[sketch_id]
            other_ids = np.flatnonzero(
                np.bincount(
                    postings[
                        concat_ranges(positions - ranks[positions], ranks[positions])
                    ]
                )
            )
            other_ids = other_ids[
                pair_filter(text_index, sketches.owner[other_ids])
                & (other_ids != sketch_id)
            ]
            if not len(other_ids):
                continue
            candidates = sketches.owner[other_ids]
            in_band = (
                np.minimum(bands[text_index], bands[candidates])
                == sketches.band[sketch_id]
            )
            within_threshold = self.allows(
                sketches.distances(sketch_id, other_ids, parities),
                sizes[text_index] + sizes[candidates],
            )
            yield text_index, candidates[in_band & within_threshold]

    def _block_count(self, band: int) -> int:
        """Return a block count (a multiple of four) at which non-empty blocks comfortably exceed the tolerance."""
        slack = 100 / self.percent - 1
        return 4 * max(math.ceil(2**band * max(2 * slack, 8 * slack**2) / 4), 4)


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(32), sizes)


def _build_prefix_index(sketches: Sketches) -> tuple[np.ndarray, np.ndarray]:
    """Index each sketch's `tolerance + 1` rarest keys; return sketch ids by key and their posting list positions."""
    keys, sketch_ids = sketches.keys()
    _, keys, counts = np.unique(keys, return_inverse=True, return_counts=True)
    order = np.lexsort([keys, counts[keys], sketch_ids])
    keys, sketch_ids = keys[order], sketch_ids[order]
    is_indexed = (
        get_positions_in_runs(mark_run_starts(sketch_ids))
        <= sketches.tolerance[sketch_ids]
    ) & (counts[keys] > 1)
    order = np.argsort(keys[is_indexed], kind="stable")
    return sketch_ids[is_indexed][order], get_positions_in_runs(
        mark_run_starts(keys[is_indexed][order])
    )
