"""Integer arithmetic on bitmaps, based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001).

Bit-sliced integers are stored as an array of unsigned 64-bit words. The first axis indexes the two's complement bits,
least significant first. The last axis packs 64 rows per word, so each bitwise operation processes 64 rows at once.
"""

import numpy as np

GROUP_SIZE = 8

_ALL_ROWS_MASK = ~np.uint64(0)


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, zero-padding the final word."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def to_flags(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack the last axis into one boolean per row."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_slices(values: np.ndarray) -> np.ndarray:
    """Convert signed integers to bit slices. The last axis of ``values`` indexes the rows."""
    return np.array(
        [to_bitmaps(values >> bit & 1 == 1) for bit in range(_signed_width(values))]
    )


def values_at(
    slices: np.ndarray, query_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Decode the values at the given (query, row) indices from slices of shape (bits, queries, words)."""
    bits = (
        slices[:, query_indices, row_indices // 64].view(np.int64) >> row_indices % 64
        & 1
    )
    bits[-1] *= -1
    return (bits << np.arange(len(bits))[:, None]).sum(axis=0)


def add(
    left: np.ndarray, right: np.ndarray, carry: np.uint64 = np.uint64(0)
) -> np.ndarray:
    """Add two bit-sliced integers with a ripple-carry adder and trim redundant sign slices."""
    width = max(len(left), len(right)) + 1
    total = np.empty(
        (width, *np.broadcast_shapes(left.shape[1:], right.shape[1:])), np.uint64
    )
    for bit in range(width):
        left_slice = left[min(bit, len(left) - 1)]
        right_slice = right[min(bit, len(right) - 1)]
        propagate = left_slice ^ right_slice
        np.bitwise_xor(propagate, carry, out=total[bit])
        propagate &= carry
        carry = propagate | left_slice & right_slice
    while width > 1 and np.array_equal(total[width - 1], total[width - 2]):
        width -= 1
    return total[:width]


def subset_sums(attributes: np.ndarray) -> np.ndarray:
    """Precompute all subset sums for each group of eight attributes, given slices of shape (bits, attributes, words).

    The result has shape (bits, groups, 256, words). All queries share it, saving seven of every eight additions.
    """
    groups = attributes.reshape(len(attributes), -1, GROUP_SIZE, attributes.shape[-1])
    sums = np.zeros_like(groups[:1, :, :1])
    for attr_index in range(GROUP_SIZE):
        sums_with_attr = add(sums, groups[:, :, attr_index : attr_index + 1])
        width = max(len(sums), len(sums_with_attr))
        sums = np.concatenate(
            [_sign_extend(sums, width), _sign_extend(sums_with_attr, width)], axis=2
        )
    return sums


def weighted_sums(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each row's inner product with each row of ``weights``, as slices of shape (bits, queries, words).

    For each weight bit, most significant first, double the total and add the attributes whose weight has that bit set.
    """
    group_indices = np.arange(sums.shape[1])[:, None]
    total = None
    for bit in reversed(range(_signed_width(weights))):
        terms = sums[
            :,
            group_indices,
            np.packbits(weights >> bit & 1 == 1, axis=1, bitorder="little").T,
        ]
        while terms.shape[1] > 1:
            if terms.shape[1] % 2:
                terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
            terms = add(*np.split(terms, 2, axis=1))
        term = terms[:, 0]
        zero = np.zeros_like(terms[:1, 0])
        # The sign bit of a two's complement weight has a negative place value.
        total = (
            add(zero, ~term, carry=_ALL_ROWS_MASK)
            if total is None
            else add(np.concatenate([zero, total]), term)
        )
    return total


def select_top_k_rows(
    scores: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's top ``k`` scores within its ``candidates`` bitmap.

    Slices are scanned from the most significant down, selecting or pruning rows at each step. Rows remaining at the
    cutoff have identical scores, and these ties are broken by lowest row index.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for higher in [~scores[-1], *scores[-2::-1]]:
        tentative = selected | tied & higher
        exceeds_k = _count_set_bits(tentative) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, higher, ~higher)
    tie_mask = to_flags(tied)
    selected_ties = tie_mask & (
        tie_mask.cumsum(axis=1, dtype=np.int32) <= k - _count_set_bits(selected)
    )
    return np.nonzero(to_flags(selected) | selected_ties)


def _count_set_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, keepdims=True, dtype=np.int64)


def _signed_width(values: np.ndarray) -> int:
    return int(max(values.max(), ~values.min())).bit_length() + 1


def _sign_extend(slices: np.ndarray, width: int) -> np.ndarray:
    """Repeat the sign slice until there are ``width`` slices."""
    return slices[np.minimum(np.arange(width), len(slices) - 1)]
