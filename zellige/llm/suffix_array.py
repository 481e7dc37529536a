"""Suffix array construction by induced sorting (SA-IS), and permuted longest-common-prefix (PLCP) arrays.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A text is an array of
integers terminated by a unique 0 sentinel. A suffix is *S-type* if it sorts before the suffix at the next
position, and *L-type* otherwise. An *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one.
"""

import numpy as np

from zellige.llm.arrays import (
    lengths_to_offsets,
    get_positions_in_runs,
    concat_ranges,
    mark_run_starts,
)

_UNFILLED = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of `text`, in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    bucket_offsets = lengths_to_offsets(np.bincount(text))

    # Inducing from the LMS suffixes in any order sorts the LMS substrings.
    presorted = _induced_sort(
        text,
        is_s_type,
        bucket_offsets,
        lms_positions[np.argsort(text[lms_positions], kind="stable")],
    )
    ranks = _rank_lms_substrings(text, lms_positions, presorted)
    order = (
        np.argsort(ranks)
        if int(ranks.max()) + 1 == len(ranks)
        else build_suffix_array(ranks)
    )
    return _induced_sort(text, is_s_type, bucket_offsets, lms_positions[order])


def compute_permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray, barrier: int = 0
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array, indexed by text position.

    Symbols <= `barrier` never match. Most values equal the previous value minus one. Only the irreducible
    values, where the two suffixes are preceded by different symbols, are computed by direct comparison.
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    prev_symbols = np.roll(text, 1)
    active = np.flatnonzero(
        (prev_symbols != prev_symbols[predecessors])
        | (prev_symbols <= barrier)
        | (text == 0)
    )
    match_end = np.zeros(len(text), np.int64)
    match_end[active] = active
    active_predecessors = predecessors[active]
    length = 0
    while len(active):
        symbols = text[length:][active]
        is_match = (symbols == text[length:][active_predecessors]) & (symbols > barrier)
        active = active[is_match]
        active_predecessors = active_predecessors[is_match]
        length = length + 1
        match_end[active] += 1
    return np.maximum.accumulate(match_end) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols is S-type if a greater symbol follows it."""
    run_starts = np.flatnonzero(mark_run_starts(text))
    is_s_type_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], True)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, presorted: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, which extends from one LMS position to the next."""
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    order = lms_indices[presorted]
    order = order[order >= 0]
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=len(text) - 1)[order] + 1

    is_new_rank = mark_run_starts(lengths)
    length_ties = np.flatnonzero(~is_new_rank)
    differs = (
        text[concat_ranges(starts[length_ties], lengths[length_ties])]
        != text[concat_ranges(starts[length_ties - 1], lengths[length_ties])]
    )
    is_new_rank[np.repeat(length_ties, lengths[length_ties])[differs]] = True
    ranks = np.empty(len(order), np.min_scalar_type(is_new_rank.sum()))
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    bucket_offsets: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Place the LMS suffixes at their bucket tails, then induce the L-type suffixes and from them the S-type ones."""
    prev_symbols = np.roll(text, 1)
    l_type_counts = np.bincount(text[~is_s_type], minlength=len(bucket_offsets) - 1)
    # The suffix at position 0 induces nothing, so 0 doubles as a placeholder for slots that the first pass skips.
    slots = np.zeros(len(text), np.int32)
    slots[concat_ranges(bucket_offsets[:-1], l_type_counts)] = _UNFILLED
    is_s_type_slot = slots != _UNFILLED
    reversed_lms = lms_positions[::-1]
    slots[
        bucket_offsets[1:][text[reversed_lms]]
        - 1
        - get_positions_in_runs(mark_run_starts(text[reversed_lms]))
    ] = reversed_lms
    _run_induction_pass(
        slots,
        bucket_offsets[:-1].copy(),
        prev_symbols,
        np.append(False, ~is_s_type[:-1]),
    )

    slots[is_s_type_slot] = _UNFILLED
    slots[0] = len(text) - 1
    reversed_slots = slots[::-1].copy()
    _run_induction_pass(
        reversed_slots,
        len(text) - bucket_offsets[1:],
        prev_symbols,
        np.append(False, is_s_type[:-1]),
    )
    return reversed_slots[::-1].copy()


def _run_induction_pass(
    slots: np.ndarray,
    bucket_heads: np.ndarray,
    prev_symbols: np.ndarray,
    can_induce: np.ndarray,
) -> None:
    """Scan `slots` in order, placing suffix `i - 1` at its bucket head for each suffix `i` marked in `can_induce`.

    All slots up to the next unfilled one are independent of each other, so they are processed as a batch.
    """
    cursor, lookahead = 0, 64
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead]
        min_index = batch.argmin()
        if batch[min_index] == _UNFILLED:
            batch = batch[:min_index]
        cursor = cursor + len(batch)
        lookahead = 4 * len(batch) + 64
        batch = batch[can_induce[batch]]
        symbols = prev_symbols[batch]
        order = symbols.argsort(kind="stable")
        symbols = symbols[order]
        targets = bucket_heads[symbols] + get_positions_in_runs(
            mark_run_starts(symbols)
        )
        slots[targets] = batch[order] - 1
        np.maximum.at(bucket_heads, symbols, targets + 1)
