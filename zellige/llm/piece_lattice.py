"""SentencePiece tokenization as a best-path (Viterbi) search over a lattice in the max-plus semiring.

In a unigram model, an edge's weight is its piece's score. In a BPE model, it is 0 if the piece can follow
the previous one, and -inf otherwise. A piece sequence is the BPE encoding of a text if and only if each
adjacent pair is the BPE encoding of that pair's text, so the only finite-weight path is the BPE encoding.
"""

from collections.abc import Sequence
from functools import cache, reduce
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from zellige.llm.arrays import (
    split_bytes,
    flatten_to_bytes,
    map_in_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_run_offsets,
    mark_run_starts,
)
from zellige.llm.word_cache import WordCache, build_id_lists

SPACE_SYMBOL = "▁"

# A lattice can have an edge for every piece length at every character, and a path for every state. To bound
# its size, limit the characters of a word scored at once and the bytes of words encoded per batch.
_SEGMENT_CHARS = 512
_TRACED_BYTES = 1 << 18


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of the transfer matrices of two consecutive text segments."""
    return (left[:, :, None] + right[None]).max(axis=1)


class BoundaryState(NamedTuple):
    """A lattice state at a boundary: `piece` covers `back` characters before it and `ahead` after it."""

    piece: int
    back: int
    ahead: int


class PieceModel:
    """A unigram or BPE model with byte fallback and without user-defined symbols. Broadcast it before use."""

    def __init__(self, proto: bytes):
        self._proto = proto
        model = self._processor = SentencePieceProcessor(model_proto=proto)
        self._pieces = model.id_to_piece(list(range(len(model))))
        predicates = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        is_special = np.any(
            [predicate(list(range(len(model)))) for predicate in predicates], axis=0
        )
        self._ids = {
            piece: piece_id
            for piece_id, piece in enumerate(self._pieces)
            if not is_special[piece_id]
        }
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        # The unknown id is the sentinel for both byte-fallback characters and the start of a text.
        self._none = model.unk_id()
        if self._none in self._byte_ids or any(
            SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL) for piece in self._ids
        ):
            raise ValueError(
                "the model must have byte fallback, and no piece may run from one word into the next"
            )
        self.longest_piece = max(map(len, self._ids))
        self._lengths = np.where(is_special, 1, [len(piece) for piece in self._pieces])
        self._scores = np.array(model.get_score(list(range(len(model)))), np.float64)
        self._scores[self._none] = self._scores[~is_special].min() - 10
        self._trie = self._merges = self._spellings = None
        self._cache = WordCache(
            lambda words: map_in_slices(self._encode_words, words, _TRACED_BYTES)
        )
        # It is safe to split between two characters if no piece contains the byte pair at their boundary.
        self._parts_bytes = np.ones((256, 256), bool)
        self._parts_bytes[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._parts_bytes[pair] = False

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        return cls(Path(path).read_bytes())

    def __reduce__(self) -> tuple:
        return type(self), (self._proto,)

    def normalize(self, text: str) -> str:
        """Apply the model's normalization: SPACE_SYMBOL replaces spaces and, in most models, prefixes the text."""
        return self._processor.normalize(text)

    def encode(self, normalized: pa.Array) -> pa.ListArray:
        """Return the token ids on the best path for each normalized text."""
        data, offsets = flatten_to_bytes(normalized)
        is_space = np.zeros(len(data), bool)
        first, second, third = SPACE_SYMBOL.encode()
        is_space[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_word_start = is_space.copy()
        is_word_start[3:] &= ~is_space[:-3]
        is_word_start[1:] |= self._parts_bytes[data[:-1], data[1:]]
        return self._cache.encode(data, offsets, is_word_start)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to UTF-8 text, skipping control pieces."""
        if self._spellings is None:
            piece_bytes = [
                piece.replace(SPACE_SYMBOL, " ").encode() * (piece in self._ids)
                for piece in self._pieces
            ]
            for byte, piece_id in enumerate(self._byte_ids):
                piece_bytes[piece_id] = bytes([byte])
            self._spellings = pa.array(piece_bytes, pa.binary())
        data, piece_offsets = flatten_to_bytes(self._spellings.take(ids.flatten()))
        offsets = piece_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        if self.normalize("a").startswith(SPACE_SYMBOL):
            starts = offsets[:-1][np.diff(offsets) > 0]
            dummy_prefixes = starts[data[starts] == ord(" ")]
            data = np.delete(data, dummy_prefixes)
            offsets = offsets - np.searchsorted(dummy_prefixes, offsets)
        return split_bytes(data, offsets)

    def borders(self, before: str, after: str) -> list[BoundaryState]:
        """Return the states between two segments, one per piece match covering the last character of `before`."""
        if not before or not after:
            return [BoundaryState(self._none, 0, 0)]
        fallback_states = (
            [] if before[-1] in self._ids else [BoundaryState(self._none, 1, 0)]
        )
        return fallback_states + [
            BoundaryState(self._ids[piece], back, ahead)
            for back in range(1, min(self.longest_piece, len(before)) + 1)
            for ahead in range(min(self.longest_piece - back, len(after)) + 1)
            if (piece := before[-back:] + after[:ahead]) in self._ids
        ]

    def transfer(
        self,
        text: str,
        entries: Sequence[BoundaryState],
        exits: Sequence[BoundaryState],
    ) -> np.ndarray:
        """Compute a chunk's transfer matrix: the best path score from each entry state to each exit state.

        All paths converge at word boundaries. The text between the first and last word boundary adds
        the same constant to every matrix element, so it is skipped.
        """
        head_end = text.find(SPACE_SYMBOL, len(text) - len(text.lstrip(SPACE_SYMBOL)))
        tail_start = len(text[: max(text.rfind(SPACE_SYMBOL), 0)].rstrip(SPACE_SYMBOL))
        boundary = [BoundaryState(self._none, 0, 0)]
        if head_end < 0:
            return self._weigh_paths(text, entries, exits)
        return self._weigh_paths(
            text[:head_end], entries, boundary
        ) + self._weigh_paths(text[tail_start:], boundary, exits)

    def _weigh_paths(
        self,
        text: str,
        entries: Sequence[BoundaryState],
        exits: Sequence[BoundaryState],
    ) -> np.ndarray:
        """Compute one word's transfer matrix, as a product of per-segment matrices if the word is very long."""
        splits = range(_SEGMENT_CHARS, len(text) - _SEGMENT_CHARS, _SEGMENT_CHARS)
        max_len = self.longest_piece
        inner_states = [
            self.borders(text[pos - max_len : pos], text[pos : pos + max_len])
            for pos in splits
        ]
        states = [tuple(boundary) for boundary in (entries, *inner_states, exits)]
        segments = (text[start:end] for start, end in pairwise([0, *splits, len(text)]))
        return reduce(
            max_plus, map(cache(self._weigh_stretch), segments, states, states[1:])
        )

    def _weigh_stretch(
        self,
        text: str,
        entries: Sequence[BoundaryState],
        exits: Sequence[BoundaryState],
    ) -> np.ndarray:
        texts = [text[entry.ahead :] for entry in entries]
        best_scores, last_ids, _, offsets = self._forward(
            texts, np.array([entry.piece for entry in entries])
        )
        exit_ids, chars_before, _ = np.array(exits).T
        starts = offsets[1:, None] - 1 - chars_before
        edge_weights = self._weigh_steps(
            last_ids[starts].ravel(), np.tile(exit_ids, len(texts))
        ).reshape(starts.shape)
        return best_scores[starts] + np.where(chars_before > 0, edge_weights, 0)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        texts = words.view(pa.string()).to_numpy(zero_copy_only=False)
        _, last_ids, code_points, offsets = self._forward(
            texts, np.full(len(texts), self._none)
        )
        on_path = np.zeros(len(last_ids), bool)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_ids[positions]]
            positions, starts = (
                positions[positions > starts],
                starts[positions > starts],
            )

        ends = np.flatnonzero(on_path)
        is_unknown = last_ids[ends] == self._none
        fallback_bytes = [
            chr(code_point).encode()
            for code_point in code_points[ends[is_unknown] - 1].tolist()
        ]
        token_counts = np.ones(len(ends), np.int64)
        token_counts[is_unknown] = list(map(len, fallback_bytes))
        ids = np.repeat(last_ids[ends], token_counts)
        ids[ids == self._none] = self._byte_ids[list(b"".join(fallback_bytes))]
        return build_id_lists(
            ids, lengths_to_offsets(token_counts)[np.searchsorted(ends, offsets)]
        )

    def _forward(
        self, texts: Sequence[str], previous_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run a batched Viterbi forward pass to find the best path's score and last piece at each position.

        Text `i` follows the piece `previous_ids[i]` and occupies `len(texts[i]) + 1` positions starting at
        `offsets[i]`. Ties are broken by choosing the longest last piece.
        """
        offsets = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        code_points = np.frombuffer(
            "\0".join([*texts, ""]).encode("utf-32-le"), "<i4"
        ).copy()
        code_points[offsets[1:] - 1] = _Trie.NO_CHARACTER
        ends, piece_ids = self._steps(code_points)
        depths = ends - offsets[offsets_to_parent_indices(offsets)[ends]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        ends = ends[order]
        piece_ids = piece_ids[order]
        depth_offsets = get_run_offsets(mark_run_starts(depths[order])).tolist()

        best_scores = np.full(offsets[-1], -np.inf)
        last_ids = np.full(offsets[-1], self._none)
        best_scores[offsets[:-1]], last_ids[offsets[:-1]] = 0, previous_ids
        starts = ends - self._lengths[piece_ids]
        for lo, hi in zip(depth_offsets, depth_offsets[1:]):
            edge_starts = starts[lo:hi]
            edge_ends = ends[lo:hi]
            edge_pieces = piece_ids[lo:hi]
            scores = best_scores[edge_starts] + self._weigh_steps(
                last_ids[edge_starts], edge_pieces
            )
            np.maximum.at(best_scores, edge_ends, scores)
            is_best = scores == best_scores[edge_ends]
            last_ids[edge_ends[is_best]] = edge_pieces[is_best]
        return best_scores, last_ids, code_points, offsets

    def _steps(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and id of every piece match and unknown character, shortest pieces first."""
        if self._trie is None:
            self._trie = _Trie(self._ids)
            self._merges = (
                None
                if _is_unigram(self._processor)
                else _MergeHistory(self._ids, self._scores, self._none)
            )
        ends, piece_ids = self._trie.find(code_points)
        is_unknown = code_points != _Trie.NO_CHARACTER
        is_unknown[ends[self._lengths[piece_ids] == 1] - 1] = False
        unknown_ends = np.flatnonzero(is_unknown) + 1
        return np.append(unknown_ends, ends), np.append(
            np.full(len(unknown_ends), self._none), piece_ids
        )

    def _weigh_steps(
        self, previous_ids: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        if self._merges is None:
            return self._scores[piece_ids]
        return np.where(self._merges.keep_apart(previous_ids, piece_ids), 0, -np.inf)


class _Trie:
    """A vectorized trie that finds all pieces in an array of code points, advancing one character per iteration."""

    NO_CHARACTER = 0x110000

    def __init__(self, ids: dict[str, int]):
        prefixes = list(
            dict.fromkeys(
                piece[:length] for piece in ids for length in range(1, len(piece) + 1)
            )
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)} | {
            "": len(prefixes)
        }
        self._edges = pd.Index(
            [nodes[prefix[:-1]] << 21 | ord(prefix[-1]) for prefix in prefixes]
        )
        self._pieces = np.array([ids.get(prefix, -1) for prefix in prefixes])

    def find(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.arange(len(code_points))
        nodes = np.full(len(code_points), len(self._edges))
        ends = [positions[:0]]
        matched_ids = [positions[:0]]
        while len(positions):
            nodes = self._edges.get_indexer(nodes << 21 | code_points[positions])
            positions = positions[nodes >= 0] + 1
            nodes = nodes[nodes >= 0]
            piece_ids = self._pieces[nodes]
            ends.append(positions[piece_ids >= 0])
            matched_ids.append(piece_ids[piece_ids >= 0])
        return np.concatenate(ends), np.concatenate(matched_ids)


class _MergeHistory:
    """The BPE merge sequence of each piece: every merge's score, and the first and last symbol before that merge."""

    _MEMO_SLOTS = 1_048_573

    def __init__(self, ids: dict[str, int], scores: np.ndarray, unk_id: int):
        shape = (len(scores), max(map(len, ids)))
        self._next_score, (self._first, self._last) = np.full(shape, -np.inf), np.full(
            (2, *shape), unk_id
        )
        self._is_built = np.ones(len(scores), bool)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        pair_scores = {}
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    pair_scores[ids[piece[:split]] << 32 | ids[piece[split:]]] = (
                        piece_scores[piece]
                    )
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step] = ids.get(symbols[0], unk_id)
                self._last[piece_id, step] = ids.get(symbols[-1], unk_id)
                merge_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self._next_score[piece_id, step], pos = best_score, merge_scores.index(
                    best_score
                )
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._is_built[piece_id] = len(symbols) == 1
        self._pairs = pd.Index(list(pair_scores))
        self._pair_scores = np.array([*pair_scores.values(), -np.inf])
        self._memo = np.full(self._MEMO_SLOTS, -1)

    def keep_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes the concatenation of each `left` and `right` piece as exactly that pair."""
        pairs = left << 32 | right
        cache_entries = self._memo[pairs % self._MEMO_SLOTS]
        is_miss = cache_entries >> 1 != pairs
        if is_miss.any():
            inverse, unique_pairs = pd.factorize(pairs[is_miss])
            new_entries = unique_pairs << 1 | self._replay(
                *np.divmod(unique_pairs, 1 << 32)
            )
            self._memo[unique_pairs % self._MEMO_SLOTS] = new_entries
            cache_entries[is_miss] = new_entries[inverse]
        return cache_entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges (best score, then leftmost), rejecting pairs that merge across the boundary."""
        is_valid = self._is_built[left] & self._is_built[right]
        active, (left_step, right_step) = np.arange(len(left)), np.zeros(
            (2, len(left)), np.int64
        )
        while len(active):
            boundary_pairs = (
                self._last[left[active], left_step] << 32
                | self._first[right[active], right_step]
            )
            cross_score = self._pair_scores[self._pairs.get_indexer(boundary_pairs)]
            left_score = self._next_score[left[active], left_step]
            right_score = self._next_score[right[active], right_step]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_valid[active[merges_across]] = False
            is_active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            left_step = left_step + left_first
            right_step = right_step + ~left_first
            active = active[is_active]
            left_step = left_step[is_active]
            right_step = right_step[is_active]
        return is_valid


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
