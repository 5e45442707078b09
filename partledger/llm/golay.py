"""Locality-sensitive hashing (LSH) keys for 64-bit fingerprints, based on the binary Golay code.

Two fingerprints within Hamming distance 3 always share a key.

The (23, 12) Golay code is perfect: every 23-bit word lies within three bits of exactly one codeword, and decodes to
that codeword's 12-bit index. Decoding a word's 23 neighbours as well gives at most six indices. If two words differ in
one bit, one has odd Hamming weight, so they share an index even if only odd-weight words emit all six.

A fingerprint is split into two 23-bit segments and an 18-bit tail segment, whose two halves serve as its indices.
Three differing bits either fall one per segment, or leave one segment identical and another with at most one
difference. Each of these seven cases has its own key table. A fingerprint has about 37 keys of 30 to 35 bits, and
unrelated fingerprints collide in about one in twenty million pairs.
"""

from functools import cache
from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12

_HALF_BITS = 9
_MAX_INDICES = 6
_TABLE_SHIFT = 40
_MISSING_KEY = -1


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six columns of codeword indices per 23-bit word, nearest codeword first and padded with -1."""
    corrections = _build_correction_table()[_compute_syndromes(words)]
    corrections[np.bitwise_count(words) % 2 == 0, 1:] = _MISSING_KEY
    return np.where(
        corrections == _MISSING_KEY,
        _MISSING_KEY,
        (words >> CHECK_BITS)[:, None] ^ corrections,
    )


def generate_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all LSH keys for the signed 64-bit fingerprints, and the index of each key's source fingerprint."""
    first = _extract_bits(fingerprints, 0, WORD_BITS)
    second = _extract_bits(fingerprints, WORD_BITS, WORD_BITS)
    tail = _extract_bits(fingerprints, 2 * WORD_BITS, 2 * _HALF_BITS)
    tail_halves = np.column_stack(
        [_extract_bits(tail, 0, _HALF_BITS), tail >> _HALF_BITS | 1 << _HALF_BITS]
    )
    exact_parts = [first[:, None], second[:, None], tail[:, None]]
    fuzzy_parts = [
        find_nearby_codeword_indices(first),
        find_nearby_codeword_indices(second),
        tail_halves,
    ]

    tables = [
        _append_index(exact_parts[i], fuzzy_parts[j])
        for i, j in permutations(range(3), 2)
    ]
    tables.append(
        _append_index(_append_index(fuzzy_parts[0], fuzzy_parts[1]), fuzzy_parts[2])
    )
    keys = np.hstack(
        [table | table_id << _TABLE_SHIFT for table_id, table in enumerate(tables)]
    )
    row_indices, column_indices = np.nonzero(keys >= 0)
    return keys[row_indices, column_indices], row_indices


def _extract_bits(values: np.ndarray, start: int, num_bits: int) -> np.ndarray:
    return values >> start & (1 << num_bits) - 1


def _append_index(prefixes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Concatenate the bits of every (prefix, index) pair in each row. A missing part makes the key negative."""
    keys = prefixes[:, :, None] << INDEX_BITS | indices[:, None, :]
    return keys.reshape(len(keys), prefixes.shape[1] * indices.shape[1])


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> CHECK_BITS + shift & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to XOR masks that turn a word's upper 12 bits into its and its neighbours' codeword indices."""
    bit_masks = 1 << np.arange(WORD_BITS)
    errors = np.array(
        [
            sum(bits)
            for weight in range(4)
            for bits in combinations(bit_masks.tolist(), weight)
        ]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    neighbours = errors[:, None] ^ bit_masks
    neighbour_corrections = bit_masks ^ errors[_compute_syndromes(neighbours)]
    corrections = np.full((len(errors), _MAX_INDICES), _MISSING_KEY)
    for syndrome, xor_masks in enumerate(
        np.column_stack([errors, neighbour_corrections]) >> CHECK_BITS
    ):
        unique_masks = list(dict.fromkeys(xor_masks.tolist()))
        corrections[syndrome, : len(unique_masks)] = unique_masks
    return corrections
