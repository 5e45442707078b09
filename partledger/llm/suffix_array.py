"""Build the suffix array of one shard by induced sorting, and its permuted longest-common-prefix (LCP) array.

The sort is SA-IS from Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009).
The LCP computation follows Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).

A suffix is S-type if it is smaller than the next suffix, and L-type otherwise. An LMS (leftmost S-type) suffix is an
S-type suffix preceded by an L-type suffix.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from partledger.llm.arrays import lengths_to_offsets, concat_ranges

_INITIAL_COMPARE_BYTES = 8
# Below this many suffixes, a plain loop is faster than the dozen numpy calls of the vectorized path.
_SHORT_SEGMENT_LENGTH = 96


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the byte array, in lexicographic order."""
    symbols = np.append(data.astype(np.int32) + 1, np.int32(0))
    return _sort_suffixes(symbols)[1:] if len(data) else np.zeros(0, np.int32)


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, indexed by text position.

    If both suffixes are preceded by the same byte, the value is reducible: it equals the previous position's value
    minus one. Only irreducible positions need a direct comparison.
    """
    size = len(data)
    positions = np.arange(size, dtype=np.int32)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = (
        (np.roll(data, 1) == data[predecessors - 1])
        & (positions > 0)
        & (predecessors > 0)
        & (predecessors < size)
    )
    irreducible = positions[~is_reducible]
    prefix_ends = np.zeros(size, np.int32)
    prefix_ends[irreducible] = irreducible + _compute_lcp_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(prefix_ends) - positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes with SA-IS. Requires at least two symbols, ending in a unique zero sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type.copy()
    is_lms[0] = False
    is_lms[1:] &= ~is_s_type[:-1]
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    # Induced sorting orders the LMS suffixes by their LMS substrings, regardless of their initial order.
    partial_order = _induced_sort(
        symbols,
        is_s_type,
        lms_positions[_stable_sort_with_indices(symbols[lms_positions])[1]],
    )
    substring_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        partial_order[is_lms[partial_order]]
    ]
    ranks = _rank_lms_substrings(symbols, lms_positions, substring_order)
    suffix_order = (
        substring_order if ranks.max() + 1 == len(ranks) else _sort_suffixes(ranks)
    )
    return _induced_sort(symbols, is_s_type, lms_positions[suffix_order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols takes the type of its last position."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_type_run = (symbols[:-1] < symbols[1:])[run_ends]
    return np.append(np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, substring_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    starts = lms_positions[substring_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[substring_order]
    differs = lengths[1:] != lengths[:-1]
    same_length_pairs = np.flatnonzero(~differs)
    if len(same_length_pairs):
        pair_lengths = lengths[same_length_pairs]
        positions = concat_ranges(starts[same_length_pairs], pair_lengths)
        mismatches = (
            symbols[positions]
            != symbols[
                positions + np.repeat(np.diff(starts)[same_length_pairs], pair_lengths)
            ]
        )
        differs[same_length_pairs] = np.logical_or.reduceat(
            mismatches, lengths_to_offsets(pair_lengths)[:-1]
        )
    ranks = np.zeros(len(lms_positions), np.int32)
    ranks[substring_order[1:]] = np.cumsum(differs)
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place the sorted LMS suffixes at their bucket ends, then induce the L-type and finally the S-type suffixes."""
    counts = np.bincount(2 * symbols + is_s_type, minlength=2 * symbols.max() + 2)
    bucket_offsets = lengths_to_offsets(counts[::2] + counts[1::2])
    is_s_type_slot = np.repeat(np.tile([False, True], len(counts) // 2), counts)

    suffix_array = np.zeros(len(symbols), np.int32)
    lms_counts = np.bincount(symbols[sorted_lms], minlength=len(bucket_offsets) - 1)
    suffix_array[concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = (
        sorted_lms
    )
    _InductionScan(
        suffix_array,
        np.where(is_s_type, -1, symbols),
        bucket_offsets[:-1].copy(),
        ~is_s_type_slot,
    ).run()

    # The S-type pass runs the same scan in reverse. The sentinel has no successor to induce it, so it keeps its slot.
    is_s_type_slot[0] = False
    reversed_array = suffix_array[::-1].copy()
    _InductionScan(
        reversed_array,
        np.where(is_s_type, symbols, -1),
        len(symbols) - bucket_offsets[1:],
        is_s_type_slot[::-1],
    ).run()
    return reversed_array[::-1]


class _InductionScan:
    """Scans ``suffix_array`` and writes each suffix's predecessor to the next free slot of its bucket.

    Suffixes with bucket -1 are not induced by this scan. All entries before the first pending slot are final, so long
    segments can be processed in one vectorized step.
    """

    def __init__(
        self,
        suffix_array: np.ndarray,
        buckets: np.ndarray,
        free_slots: np.ndarray,
        is_pending: np.ndarray,
    ) -> None:
        self._flags = bytearray(np.append(is_pending, True))
        self._arrays = (
            suffix_array,
            np.append(np.int32(-1), buckets[:-1]),
            free_slots,
            np.frombuffer(self._flags, bool),
        )
        self._cells = tuple(map(memoryview, self._arrays))

    def run(self) -> None:
        start = 0
        while start < len(self._flags) - 1:
            end = self._flags.index(True, start)
            if end - start < _SHORT_SEGMENT_LENGTH:
                end = start + _SHORT_SEGMENT_LENGTH
                self._one_by_one(start, end)
            else:
                self._at_once(start, end)
            start = end

    def _one_by_one(self, start: int, end: int) -> None:
        suffix_array, predecessor_buckets, free_slots, is_pending = self._cells
        for suffix in suffix_array[start:end]:
            if (bucket := predecessor_buckets[suffix]) >= 0:
                slot = free_slots[bucket]
                suffix_array[slot], is_pending[slot], free_slots[bucket] = (
                    suffix - 1,
                    False,
                    slot + 1,
                )

    def _at_once(self, start: int, end: int) -> None:
        suffix_array, predecessor_buckets, free_slots, is_pending = self._arrays
        suffixes = suffix_array[start:end]
        buckets = predecessor_buckets.take(suffixes)
        inducing = (buckets >= 0).nonzero()[0]
        buckets, bucket_order = _stable_sort_with_indices(buckets[inducing])
        slots = (
            free_slots[buckets]
            + np.arange(len(buckets))
            - buckets.searchsorted(buckets)
        )
        suffix_array[slots], is_pending[slots], free_slots[buckets] = (
            suffixes[inducing[bucket_order]] - 1,
            False,
            slots + 1,
        )


def _stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices, preserving the order of equal keys."""
    packed = keys.astype(np.int64) << 32 | np.arange(len(keys))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def _compute_lcp_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair. The comparison window widens as fewer pairs remain active."""
    max_lengths = len(data) - np.maximum(left, right)
    padded = np.concatenate(
        [data, np.zeros(len(data) + _INITIAL_COMPARE_BYTES, np.uint8)]
    )
    lengths = np.zeros(len(left), np.int32)
    active = np.flatnonzero(max_lengths)
    while len(active):
        width = max(_INITIAL_COMPARE_BYTES, len(data) // len(active))
        windows = sliding_window_view(padded, width)
        match_lengths = lengths[active]
        mismatches = (
            windows[left[active] + match_lengths]
            != windows[right[active] + match_lengths]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lengths[active] = match_lengths = match_lengths + np.where(
            has_mismatch, first_mismatch, width
        )
        active = active[~has_mismatch & (match_lengths < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
